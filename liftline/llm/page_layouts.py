"""Training pages for main-text extraction, for those who have no labelled pages of their own.

An article is set among the things that surround one on the web, so its text is known without any
labelling. Sites differ in how much their markup gives away: some use semantic tags, some telling
names, and some neither. Articles range from a few paragraphs to manuals with dozens of nested
sections, whose ids are made from their headings and so may say anything. The words are filler, as
no feature looks at what a text says.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from liftline.llm.dom import WEAK_KEYWORDS, NEUTRAL_KEYWORDS, STRONG_KEYWORDS, NodeFlag
from liftline.schema import SEED

N_PAGES = 4_000

_SEMANTIC_TAGS = {
    NodeFlag.MENU: "nav",
    NodeFlag.HEADER: "header",
    NodeFlag.FOOTER: "footer",
    NodeFlag.SIDEBAR: "aside",
    NodeFlag.FORM: "form",
    NodeFlag.CONTENT: "article",
}

# Layout keywords, which also appear occasionally in generated headings.
_LAYOUT_WORDS = " ".join([*STRONG_KEYWORDS.values(), *WEAK_KEYWORDS.values()]).split()

_FILLER_WORDS = [
    ascii_lowercase[start : start + length]
    for start in range(17)
    for length in range(2, 10)
]
_PUNCTUATED_WORDS = [
    word + suffix for word in _FILLER_WORDS for suffix in ("",) * 12 + (",", ".")
]


def generate_labelled_pages(
    spark: SparkSession, n_pages: int = N_PAGES, seed: int = SEED
) -> DataFrame:
    """Generate ``n_pages`` rows of ``html`` and ``main_text``, deterministically for a given seed."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [
                generate_page(f"{seed}/{page_id}")
                for page_id in batch["id"].to_pylist()
            ]
            yield pa.record_batch(
                list(map(list, zip(*pages))), names=["html", "main_text"]
            )

    return spark.range(n_pages).mapInArrow(
        generate_batches, "html string, main_text string"
    )


def generate_page(seed: str) -> tuple[str, str]:
    """Generate one page and return its HTML and main text."""
    generator = _PageGenerator(seed)
    return generator.page(), "\n".join(generator.main_blocks)


class _PageGenerator:
    def __init__(self, seed: str) -> None:
        self.main_blocks: list[str] = []
        self._random = random.Random(seed)
        self._semantic = self._random.choice((0, 0.5, 1))
        self._telling = self._random.choice((0, 0, 0.8, 1, 1, 1))
        self._paragraph = self._random.choice(("p",) * 6 + ("div",))
        self._passage_frame = self._frame(0.2)
        self._section_frame = self._frame(0.2)
        self._uses_tables = self._chance(0.1)
        self._naming = self._random.choice(("class", "class", "id"))
        self._box_names = self._random.choice((["box"], _FILLER_WORDS, _FILLER_WORDS))
        self._section_tag = self._random.choice(
            ("section", "div", None) * 4 + ("article",)
        )
        self._section_class = self._random.choice(
            ("", "", "part", "part {}", "article-section")
        )
        self._anchor = self._random.choice(
            ("section", "section", "heading", "span", None)
        )
        self._heading_frame = self._random.choice(
            ("{}",) * 6
            + ("<div>{}</div>", "<header>{}</header>", '<div class="header">{}</div>')
        )
        self._heading_class = ' class="section-header"' if self._chance(0.05) else ""
        self._links_headings = self._chance(0.08)
        self._abridges_ids = self._chance(0.7)

    def page(self) -> str:
        if self._chance(0.1):
            return self._article(is_bare=self._chance(0.5))
        # Only sites that name all boilerplate descriptively get a full-width headline or no article.
        banner = self._some(0.1 * (self._telling == 1), self._banner)
        is_empty = not banner and self._chance(0.08 * (self._telling == 1))
        main_column = "" if is_empty else self._article(has_headline=not banner)
        main_column += self._some(0.3, self._links, self._comments, self._form)
        main_column += self._some(
            0.15 * max(self._semantic, self._telling), self._teasers
        )
        if self._chance(0.4):
            is_semantic = self._chance(self._semantic)
            main_column = (
                f"<main>{main_column}</main>"
                if is_semantic
                else self._wrap(main_column)
            )
        sidebars = [self._some(0.25, self._sidebar, self._advert) for _ in range(2)]
        top = self._some(0.5, self._header, self._menu, self._advert, self._notice)
        bottom = self._some(0.2, self._advert, self._notice) + self._some(
            0.8, self._footer
        )
        body = self._wrap(
            top + banner + self._wrap(main_column.join(sidebars)) + bottom
        )
        return f"<html><body>{f'<form>{body}</form>' if self._chance(0.03) else body}</body></html>"

    def _banner(self) -> str:
        return self._wrap(self._main("h1", self._words(1, 12)), "hero")

    def _article(self, is_bare: bool = False, has_headline: bool = True) -> str:
        level = self._random.choice((1,) * 8 + (2, 0)) * has_headline
        header = self._main(f"h{level}", self._words(1, 12)) if level else ""
        has_wrapper = level and self._chance(0.3)
        has_lead = has_wrapper and self._chance(0.3)
        if has_lead:
            header += self._main("p", self._prose(3))
        if has_wrapper:
            wrapper_tag = self._random.choice(("div", self._section_tag or "div"))
            header = (
                self._box(NodeFlag.HEADER, header)
                if self._chance(0.5)
                else _render_element(wrapper_tag, header)
            )
        if self._chance(0.45):
            # Some sites use the same heading level for sections as for the headline.
            n_sections = min(self._count(1.1, 0.9), 30)
            section_level = max(level, 1) + self._chance(0.9)
            content = self._some(0.6, self._passages) + self._sections(
                section_level, n_sections
            )
            content += self._some(
                0.15 * self._telling, lambda: self._false_section(section_level)
            )
        else:
            content = self._passages(1.4)
        boilerplate = self._some(
            0.1 * self._telling, self._comments, self._footer, self._notice
        )
        body = self._wrap(content, "text") + boilerplate
        if is_bare or self._chance(0.08 * self._telling):
            return header + body
        if not has_lead and self._chance(0.15):
            return f"<div>{header}{self._box(NodeFlag.CONTENT, body)}</div>"
        return self._box(NodeFlag.CONTENT, header + body)

    def _sections(self, level: int, n_sections: int) -> str:
        return "".join(
            self._section(level) + self._interruption() for _ in range(n_sections)
        )

    def _section(self, level: int) -> str:
        topic = self._topic(0.3)
        title = f"{topic} {self._words(1, 2)}" if self._abridges_ids else topic
        self.main_blocks.append(title)
        id_attrs = {self._anchor: f' id="{topic.replace(" ", "-")}"'}
        title_html = f'<a href="#">{title}</a>' if self._links_headings else title
        title_html = _render_element("span", title_html, id_attrs.get("span", ""))
        heading = _render_element(
            f"h{level}", title_html, id_attrs.get("heading", "") + self._heading_class
        )
        has_subsections = level < 4 and self._chance(0.15)
        body = self._section_frame.format(
            self._some(1 - has_subsections / 2, self._passages)
        )
        inner_html = self._heading_frame.format(heading) + body
        if has_subsections:
            inner_html += self._sections(level + 1, self._random.randint(1, 3))
        if not self._section_tag:
            return inner_html
        class_attr = f' class="{self._section_class.format(self._words(1, 1))}"'
        return _render_element(
            self._section_tag, inner_html, id_attrs.get("section", "") + class_attr
        )

    def _false_section(self, level: int) -> str:
        """Render comments or a notice whose markup differs from a content section only by its id."""
        role = self._random.choice(
            (NodeFlag.COMMENT,) * 4 + (NodeFlag.FORM, NodeFlag.ADVERT, NodeFlag.FOOTER)
        )
        inner_html = (
            self._thread()
            if role is NodeFlag.COMMENT
            else _render_element("p", self._prose(3))
        )
        title = _render_element(f"h{level}", self._words(1, 3))
        section_id = self._random.choice(STRONG_KEYWORDS[role].split())
        return _render_element(
            self._section_tag or "section", title + inner_html, f' id="{section_id}"'
        )

    def _passages(self, log_count: float = 0.5) -> str:
        passages = (self._passage() for _ in range(self._count(log_count, 0.9)))
        return "".join(
            self._passage_frame.format(passage) + self._interruption()
            for passage in passages
        )

    def _interruption(self) -> str:
        return self._some(0.02 * self._telling, self._advert, self._links, self._form)

    def _passage(self) -> str:
        rare_types = (
            "h2",
            "h3",
            "ul",
            "dl",
            "table",
            "blockquote",
            "div",
            "pre",
            "figure",
            "named",
        )
        block_type = (
            self._random.choice(rare_types) if self._chance(0.3) else self._paragraph
        )
        n_items = self._random.randint(1, 4)
        if block_type == "ul":
            return _render_element(
                "ul", "".join(self._main("li", self._prose(2)) for _ in range(n_items))
            )
        if block_type == "dl":
            term = self._main("dt", self._words(1, 3))
            return _render_element("dl", term + self._main("dd", self._prose(2.5)))
        if block_type == "table":
            return self._table(n_items)
        if block_type == "pre":
            return (
                f'<div class="highlight">{self._main("pre", self._words(2, 30))}</div>'
            )
        if block_type == "figure":
            return f'<figure><img src="/">{self._main("figcaption", self._prose(2))}</figure>'
        if block_type == "named":
            return self._named_passage(n_items)
        return self._main(
            block_type,
            self._words(1, 8) if block_type in ("h2", "h3") else self._prose(3.4),
        )

    def _table(self, n_rows: int) -> str:
        """Render a two-column table in which one column may consist of links."""
        link_column = self._random.choice((0, 0, 1, None, None))

        def render_cell(column: int) -> str:
            if column == link_column:
                return _render_element(
                    "td", self._main("a", self._words(1, 4), ' href="/"')
                )
            return self._main("td", self._words(1, 4))

        return _render_element(
            "table",
            "".join(
                _render_element("tr", render_cell(0) + render_cell(1))
                for _ in range(n_rows)
            ),
        )

    def _named_passage(self, n_paragraphs: int) -> str:
        """Render article content whose topic-based id or class contains a weak layout keyword."""
        words = [self._random.choice(" ".join(WEAK_KEYWORDS.values()).split())]
        attr_name = self._random.choice(("id", "id", "class"))
        words += self._words(attr_name == "class", 1).split()
        attributes = f' {attr_name}="{"-".join(words)}"'
        tag = self._random.choice(("section", "section", "div", "p"))
        if tag == "p":
            return self._main("p", self._prose(3.4), attributes)
        title = self._main("h2", self._words(1, 4)) if self._chance(0.7) else ""
        paragraphs = (self._main("p", self._prose(3.4)) for _ in range(n_paragraphs))
        return _render_element(tag, title + "".join(paragraphs), attributes)

    def _main(self, tag: str, text: str, attributes: str = "") -> str:
        self.main_blocks.append(text)
        if tag in ("p", "li") and self._chance(0.3):
            words = text.split()
            start = self._random.randrange(len(words))
            class_attr = f' class="{self._topic(1).replace(" ", "-")}"'
            inline_tag, inline_attrs = (
                ("span", class_attr)
                if start and self._chance(0.1)
                else ("a", ' href="/"')
            )
            words[start : start + 3] = [
                _render_element(
                    inline_tag, " ".join(words[start : start + 3]), inline_attrs
                )
            ]
            text = " ".join(words)
        return _render_element(tag, text, attributes)

    def _header(self) -> str:
        title_template = self._random.choice(
            ('<h1><a href="/">{}</a></h1>', "<h1>{}</h1>", "<div>{}</div>")
        )
        widgets = self._some(0.4, self._line, self._menu, self._form)
        return self._box(
            NodeFlag.HEADER, title_template.format(self._words(1, 3)) + widgets
        )

    def _menu(self) -> str:
        return self._box(NodeFlag.MENU, self._link_list(2))

    def _links(self) -> str:
        return self._box(
            NodeFlag.SIDEBAR, self._some(0.6, self._title) + self._link_list(9)
        )

    def _teasers(self) -> str:
        """Render linked titles and excerpts of other articles, marked up like the main article."""
        level = self._random.randint(2, 4)

        def render_teaser() -> str:
            title = _render_element(
                f"h{level}", _render_element("a", self._words(2, 9), ' href="/"')
            )
            return self._box(
                NodeFlag.CONTENT, title + _render_element("p", self._prose(2.8))
            )

        teasers = "".join(render_teaser() for _ in range(self._random.randint(2, 5)))
        wrapper_tag = self._random.choice(("section", "div"))
        return _render_element(
            wrapper_tag, _render_element("h2", self._words(1, 3)) + teasers
        )

    def _sidebar(self) -> str:
        widgets = self._some(0.5, self._title, self._links, *[self._line] * 3)
        return self._box(NodeFlag.SIDEBAR, widgets)

    def _footer(self) -> str:
        return self._box(NodeFlag.FOOTER, self._line() + self._some(0.4, self._menu))

    def _advert(self) -> str:
        text = self._line()
        return self._box(
            NodeFlag.ADVERT, f'<a href="/">{text}</a>' if self._chance(0.4) else text
        )

    def _notice(self) -> str:
        return self._box(
            NodeFlag.NOTICE, f'{self._line()} <a href="/">{self._words(1, 2)}</a>'
        )

    def _form(self) -> str:
        label = f"<label>{self._words(1, 4)}</label><input>"
        prompt = self._some(0.4, self._title, self._line)
        return self._box(NodeFlag.FORM, f"<form>{prompt}{label}</form>")

    def _comments(self) -> str:
        thread = self._some(0.7, self._title) + self._thread()
        if self._chance(0.2 * self._telling):
            return f'<section id="comments">{thread}</section>'
        return self._box(NodeFlag.COMMENT, thread)

    def _thread(self) -> str:
        byline_template = self._random.choice(
            ("", "<div><b>{}</b></div>", '<a href="/">{}</a>')
        )
        role = self._random.choice((NodeFlag.COMMENT, NodeFlag.CONTENT, None))
        comments = []
        for _ in range(self._random.randint(1, 5)):
            comment = (
                f"{byline_template.format(self._words(1, 2))}<p>{self._prose(3.2)}</p>"
            )
            comments.append(self._box(role, comment) if role else comment)
        return "".join(comments)

    def _title(self) -> str:
        return "<h{0}>{1}</h{0}>".format(self._random.randint(1, 4), self._words(1, 3))

    def _line(self) -> str:
        return self._random.choice(("<p>{}</p>", "{} ")).format(self._prose(2.6))

    def _link_list(self, max_words: int) -> str:
        n_links = self._random.randint(1, 6)
        links = [f'<a href="/">{self._words(1, max_words)}</a>' for _ in range(n_links)]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _box(self, role: NodeFlag, inner_html: str) -> str:
        if role in _SEMANTIC_TAGS and self._chance(self._semantic):
            return f"<{_SEMANTIC_TAGS[role]}>{inner_html}</{_SEMANTIC_TAGS[role]}>"
        attr_value = self._random.choice(self._box_names)
        if self._chance(self._telling):
            weak_keywords = WEAK_KEYWORDS.get(role) if self._chance(0.3) else None
            suffixes = self._random.choice(
                (None, None, NEUTRAL_KEYWORDS, NEUTRAL_KEYWORDS, _FILLER_WORDS)
            )
            attr_value = self._random.choice(
                (weak_keywords or STRONG_KEYWORDS[role]).split()
            )
            attr_value += f"-{self._random.choice(suffixes)}" if suffixes else ""
        if self._uses_tables:
            return f'<table><tr><td {self._naming}="{attr_value}">{inner_html}</td></tr></table>'
        return f'<div {self._naming}="{attr_value}">{inner_html}</div>'

    def _frame(self, probability: float) -> str:
        """Return a template that, with the given probability, wraps article blocks in a ``div``."""
        class_name = self._random.choice(
            ("", "", "text-block", "article-body", "section-content")
        )
        return (
            f'<div class="{class_name}">{{}}</div>'
            if self._chance(probability)
            else "{}"
        )

    def _wrap(self, inner_html: str, class_name: str | None = None) -> str:
        while self._chance(0.3):
            class_names = (
                ("row", class_name)
                if class_name
                else ("row", "row", "page", "main", "with-sidebar")
            )
            inner_html = (
                f'<div class="{self._random.choice(class_names)}">{inner_html}</div>'
            )
        while self._uses_tables and self._chance(0.5):
            inner_html = f"<table><tr><td>{inner_html}</td></tr></table>"
        return inner_html

    def _some(self, probability: float, *renderers) -> str:
        selected = [render for render in renderers if self._chance(probability)]
        return "".join(
            render() for render in self._random.sample(selected, len(selected))
        )

    def _topic(self, keyword_probability: float) -> str:
        if not self._chance(keyword_probability):
            return self._words(1, 6)
        return f"{self._random.choice(_LAYOUT_WORDS)} {self._words(0, 2)}".strip()

    def _prose(self, log_word_count: float) -> str:
        return (
            " ".join(
                self._random.choices(
                    _PUNCTUATED_WORDS, k=self._count(log_word_count, 1.1)
                )
            )
            + "."
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                _FILLER_WORDS, k=self._random.randint(min_words, max_words)
            )
        )

    def _count(self, log_mean: float, log_stddev: float) -> int:
        return round(self._random.lognormvariate(log_mean, log_stddev)) or 1

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability


def _render_element(tag: str, inner_html: str, attributes: str = "") -> str:
    return f"<{tag}{attributes}>{inner_html}</{tag}>"
