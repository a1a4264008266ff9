"""Synthetic HTML page templates modelled on the markup of common site generators.

Each ``{}`` is a placeholder for generated text. Square brackets mark boilerplate to be excluded.
"""

import re
from itertools import count

from tests.llm.corpus import generate_text

LINK_LIST_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">[{generate_text(2, n)}]</a></li>' for n in range(6))
    + "</ul>"
)
TOPICS = (
    "introduction related-work side-effects binary-search discussion social-history cookies"
    " header-files legal-status navigation comments menu-planning feedback main-results conclusion"
).split()
COMMENT_THREAD_HTML = "".join(
    f"<div><b>[Reader {n}]</b><p>[{{}}]</p></div>" for n in range(3)
)
SINGLE_TOPIC_SECTIONS = {
    "discussion": '<section id="discussion"><h2>Discussion</h2><p>{}</p><p>{}</p></section>',
    "untitled discussion": '<section id="discussion"><p>{}</p></section>',
    "related work": '<section id="related-work"><h2>Related work</h2><p>{}</p></section>',
    "side effects": '<h2 id="side-effects">Side effects</h2>',
    "binary search": '<h2 id="binary-search">Binary search</h2>',
    "a heading on comments": '<h2 id="comments">Comments</h2>',
    "highlighted code": '<pre><code>x = 1 <span class="hljs-comment"># one</span></code></pre>',
    "a class from a heading": '<div class="related-work"><h3>Related work</h3><p>{}</p></div>',
}
ARTICLE_ENDINGS = {
    "a table of figures": "<table>"
    + "<tr><td>2020<td>12<td>3%</tr>" * 200
    + "</table>",
    "a table with a column of links": (
        "<table>"
        + '<tr><td><a href="/">Paris</a><td>A large city on a river</tr>' * 6
        + "</table>"
    ),
    "a list of short items": "<h2>Ingredients</h2><ul>"
    + "<li>2 eggs</li>" * 12
    + "</ul>",
    "a paragraph that is one link": '<p><a href="/">The full report of the commission</a></p>',
    "a dialogue": "<p>“Yes.”</p><p>“No.”</p>" * 10,
    "an advert in an inline element": '<ins class="adsbygoogle">[Buy now]</ins>',
    "a consent banner": '<div id="consent-banner"><p>[{}]</p><button>[OK]</button></div>',
}
PAGE_LAYOUTS = {
    "article": "<article>|</article>",
    "main": f"<nav>{LINK_LIST_HTML}</nav><main>|</main><footer>[Legal]</footer>",
    "content": f'<div class="content">|</div><div class="sidebar"><h2>[More]</h2>{LINK_LIST_HTML}</div>',
}


def render_sections(template, topics=TOPICS):
    """Render one section per topic, replacing ``@`` with its id and ``#`` with its title."""
    return "".join(
        template.replace("#", t.replace("-", " ").title()).replace("@", t)
        for t in topics
    )


TEMPLATES = {
    **{
        f"{n} {tag}s in {name}": layout.replace(
            "|",
            "<h1>A headline</h1>" + f"<{tag}><h2>A part</h2><p>{{}}</p></{tag}>" * n,
        )
        for n in (3, 10, 200)
        for tag in ("section", "div")
        for name, layout in PAGE_LAYOUTS.items()
    },
    **{
        name: f"<article><h1>A headline</h1><p>{{}}</p>{section}<p>{{}}</p></article>"
        for name, section in SINGLE_TOPIC_SECTIONS.items()
    },
    **{
        f"{ending_name} at the end of {layout_name}": layout.replace(
            "|", f"<h1>A headline</h1><p>{{}}</p><p>{{}}</p>{ending}"
        )
        for ending_name, ending in ARTICLE_ENDINGS.items()
        for layout_name, layout in PAGE_LAYOUTS.items()
    },
    **{
        f"anchored sections and then {label}": (
            "<article><h1>A guide</h1>"
            + render_sections("<section id=@><h2>#</h2><p>{}</p></section>", TOPICS[:2])
            + render_sections(
                "<section id=@><h2>[#]</h2><p>[{}]</p></section>", [label]
            )
        )
        for label in ("comments", "advertisement")
    },
    "a paper that ends with its discussion": (
        '<header><a href="/">[Journal]</a></header><article><h1>A study</h1>'
        f"{render_sections('<section id=@><h2>#</h2><p>{}</p><p>{}</p></section>', TOPICS[:5])}</article>"
        f'<section id="comments"><h2>[Comments]</h2>{COMMENT_THREAD_HTML}</section>'
    ),
    "sections and then a thread": (
        f"<article><h1>A post</h1>{render_sections('<section><h2>#</h2><p>{}</p></section>', TOPICS[:4])}"
        f'<section id="discussion"><h2>[Discussion]</h2>{COMMENT_THREAD_HTML}</section></article>'
    ),
    "sections and then bare comments": (
        f"<article><h1>A post</h1>{render_sections('<section><h2>#</h2><p>{}</p></section>', TOPICS[:4])}"
        '<section id="comments"><h2>[Comments]</h2><p>[{}]</p><p>[{}]</p></section></article>'
    ),
    "a manual": (
        f'<div class="related" role="navigation">{LINK_LIST_HTML}</div><div class="document">'
        '<div class="documentwrapper"><div class="body" role="main"><section id="user-guide">'
        "<h1>User guide</h1><p>{}</p>"
        + render_sections(
            '<section id="@"><h2>#</h2><p>{}</p><div class="highlight-python">'
            '<div class="highlight"><pre><span class="n">run</span>() '
            '<span class="comment">// now</span></pre></div></div><section id="more-@">'
            "<h3>More on it</h3><ol><li><p>{}</p></li></ol></section></section>"
        )
        + '</section></div></div><div class="sphinxsidebar" role="navigation"><h3>[Contents]</h3>'
        f'{LINK_LIST_HTML}</div></div><div class="footer">[Created with a tool.]</div>'
    ),
    "an encyclopedia": (
        f'<div id="top-navigation">{LINK_LIST_HTML}</div><div id="content">'
        '<h1 id="firstHeading">A river</h1>'
        '<div id="bodyContent"><div class="parser-output"><p>{} <a href="/x">A link</a> {}</p>'
        + render_sections(
            '<h2><span class="headline" id="@">#</span></h2><p>{}</p><ul><li>{}</li></ul>'
        )
        + f'</div></div></div><div id="footer"><p>[Text is under a licence.]</p>{LINK_LIST_HTML}</div>'
    ),
    "questions and answers": (
        f"<nav>{LINK_LIST_HTML}</nav><main><h1>Help</h1>"
        + render_sections(
            '<details id="faq-@"><summary>#?</summary><p>{}</p></details>',
            TOPICS[:1] * 6,
        )
        + "</main><aside><h2>[Contact]</h2><p>[{}]</p></aside>"
    ),
    "a long read with adverts": (
        f'<div class="masthead">{LINK_LIST_HTML}</div><article><header><h1>A report</h1></header>'
        + render_sections(
            '<div class="chapter"><header><h2>#</h2></header><div class="grid"><p>{}</p><p>{}</p>'
            '</div></div><div class="ad-slot">[Advertisement]</div>',
            TOPICS[:6],
        )
        + f'</article><div id="related-posts"><h2>[Read next]</h2>{LINK_LIST_HTML}</div>'
    ),
    "a body in pieces": (
        "<main><h1>A headline</h1>"
        + '<div class="story-text"><p>{}</p><p>{}</p></div><div class="ad">[Buy now]</div>'
        * 3
        + "</main>"
    ),
    "sections that are named as content": (
        "<article><h1>A headline</h1>"
        + render_sections(
            '<div class="post-part"><h2>#</h2><div class="part-body"><p>{}</p></div></div>'
        )
        + "</article>"
    ),
    "a live report": f"<article><h1>Live</h1>{render_sections('<article><h2>#</h2><p>{}</p></article>')}",
    "a short post with many comments": (
        '<main><article><header class="entry-header"><h1>Hello</h1></header>'
        '<div class="entry-content"><p>{}</p></div><footer>[Posted in news]</footer></article>'
        '<div id="reader-comments"><h2>[Forty thoughts]</h2><ol>'
        + '<li class="comment"><article><footer>[A reader]</footer><p>[{}]</p></article></li>'
        * 40
        + "</ol></div></main>"
    ),
    "a bare document": "<h1>Notes</h1>"
    + render_sections("<section id=@><h2>#</h2><p>{}</p></section>"),
    "sidebars that have sections too": (
        '<div id="main"><h1>A headline</h1>'
        + render_sections("<div><h2>#</h2><p>{}</p></div>", TOPICS[:3])
        + '</div><div id="sidebar">'
        + render_sections("<div><h2>[#]</h2><p>[{}]</p></div>", TOPICS[:3])
        + "</div>"
    ),
}


def render_page_and_blocks(template):
    """Render a template and return its HTML and the expected article text blocks."""
    seeds = count()
    page = re.sub("{}", lambda _: f"{generate_text(50, next(seeds))}.", template)
    article = re.sub(r"\[.*?\]|</?(a|b|span|code)\b[^>]*>", "", page)
    blocks = (" ".join(block.split()) for block in re.split("<[^>]*>", article))
    return re.sub(r"[\[\]]", "", page), list(filter(None, blocks))
