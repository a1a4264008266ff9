"""Vectorised DOM node features and hierarchical decoding for batches of pages."""

from __future__ import annotations

from functools import partial
from itertools import groupby

import numpy as np

from liftline.llm.batches import iter_runs
from liftline.llm.dom import NodeFlag, DomNodes, slug_hash

_BOILERPLATE_FLAGS = int(
    NodeFlag.MENU
    | NodeFlag.HEADER
    | NodeFlag.FOOTER
    | NodeFlag.SIDEBAR
    | NodeFlag.NOTICE
    | NodeFlag.ADVERT
    | NodeFlag.FORM
    | NodeFlag.COMMENT
)
_CONTENT_FLAGS = int(NodeFlag.ARTICLE | NodeFlag.MAIN | NodeFlag.CONTENT)
_TITLE_FLAGS = int(NodeFlag.HEADLINE | NodeFlag.HEADING)
_TEXT_BLOCK_FLAGS = int(
    _TITLE_FLAGS | NodeFlag.PARAGRAPH | NodeFlag.LIST | NodeFlag.TABLE
)

# Boilerplate whose heading usually matches its id, e.g. "Comments".
_SELF_TITLED_FLAGS = int(NodeFlag.COMMENT | NodeFlag.ADVERT)

# Shorter text outside paragraphs, lists and tables may be a commenter's name.
_BYLINE_CHARS = 50


class DomForest:
    """The DOM trees of a batch of pages, with aggregations over subtrees, ancestors and siblings.

    A node's flags come from its tag, and from its class and id unless those look unreliable.
    """

    def __init__(self, nodes: DomNodes) -> None:
        self.nodes = nodes
        self.index = np.arange(len(nodes.parent))
        self.is_root = nodes.parent == self.index
        self.page = self.is_root.cumsum() - 1
        self.root = np.flatnonzero(self.is_root)[self.page]
        self.depth = self.above(~self.is_root).astype(np.int64)
        self.own_chars = np.array([len(text.strip()) for text in nodes.texts])
        self.marks = nodes.marks
        self.title_level = self._title_levels()
        use_name_flags = ~(self._is_in_grid() | self._is_misnamed())
        self.nodes = nodes = nodes._replace(
            by_class=nodes.by_class * use_name_flags, by_id=nodes.by_id * use_name_flags
        )
        unreliable_class, unreliable_id = self._doubted_names()
        self.by_id = nodes.by_id * ~(unreliable_id & self._has_generated_id())
        self.doubted = nodes.by_class * unreliable_class | self.by_id * unreliable_id
        tag_flags = nodes.marks & ~(int(NodeFlag.INLINE) * self._is_inline_box())
        self.marks = (
            tag_flags | nodes.by_class * ~unreliable_class | self.by_id * ~unreliable_id
        )

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.concatenate([[0], values.cumsum()])
        return prefix_sums[self.nodes.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return (
            values - np.bincount(self.nodes.end, values, len(values) + 1)[:-1]
        ).cumsum()

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the nodes that precede each node on its page."""
        prefix_sums = values.cumsum() - values
        return prefix_sums - prefix_sums[self.root]

    def of_children(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's children."""
        return np.bincount(self.nodes.parent, values * ~self.is_root, len(values))

    def has(self, flags: int) -> np.ndarray:
        """Return a mask of the nodes that have any of the given flags."""
        return self.marks & int(flags) > 0

    def features(self) -> dict[str, np.ndarray]:
        """Compute per-node features by name. Text nodes inherit their parent element's flags."""
        nodes = self.nodes
        root = self.root
        has = self.has
        own_chars = self.own_chars
        element = np.where(has(NodeFlag.TEXT), nodes.parent, self.index)
        container = nodes.parent[element]
        chars = self.below(own_chars)
        n_text_nodes = self.below(has(NodeFlag.TEXT))
        n_punctuation = self.below(
            np.array([text.count(".") + text.count(",") for text in nodes.texts])
        )
        link_density = _safe_ratio(self.below(nodes.link_chars), chars)
        paragraph_chars = self.of_children(chars * has(NodeFlag.PARAGRAPH))
        return {
            **{f"is_{flag.name}": has(flag) | has(flag)[element] for flag in NodeFlag},
            "depth": self.depth,
            "chars": chars,
            "share_of_page": _safe_ratio(chars, chars[root]),
            "chars_per_node": _safe_ratio(chars, nodes.end - self.index),
            "link_density": link_density,
            "stop_density": _safe_ratio(n_punctuation, chars),
            "n_runs": n_text_nodes,
            "n_paragraphs": self.below(has(NodeFlag.PARAGRAPH)),
            "position": _safe_ratio(self.before(own_chars), chars[root]),
            "n_siblings": self.of_children(np.ones(len(chars)))[container],
            "share_of_siblings": _safe_ratio(chars, chars[container]),
            "sibling_prose": _safe_ratio(paragraph_chars, chars[root])[container],
            "sibling_link_density": link_density[container],
            "sibling_chars_per_run": _safe_ratio(chars, n_text_nodes)[container],
            "prose_above": _safe_ratio(
                self.above(paragraph_chars), self.below(paragraph_chars)[root]
            ),
            "title_level": self.title_level[element],
            "in_title": self.above(has(_TITLE_FLAGS)),
            "in_section": self.above(has(NodeFlag.SECTION)),
            **self._surroundings(own_chars - nodes.link_chars),
        }

    def feature_matrix(self) -> np.ndarray:
        """Return the features as a matrix of shape ``(n_features, n_nodes)``."""
        return np.array(list(self.features().values()), np.float64)

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """Return the most likely keep mask in which no node is kept without its parent.

        A bottom-up pass computes each node's gain: its log-odds plus its children's positive
        gains. A top-down pass then keeps a node if its gain is positive and its parent is kept.
        """
        gain = log_odds.astype(np.float64)
        deepest_first = np.argsort(-self.depth, kind="stable")[
            : np.count_nonzero(self.depth)
        ]
        for start, end in iter_runs(self.depth[deepest_first]):
            level = deepest_first[start:end]
            np.add.at(gain, self.nodes.parent[level], gain[level].clip(min=0))
        return self.above(gain <= 0) == 0

    def blocks(self, keep_mask: np.ndarray) -> list[list[tuple[str, list[int]]]]:
        """Return, per page, each block's whitespace-normalised kept text and its text node indices."""
        pages: list[list] = [[] for _ in range(np.count_nonzero(self.is_root))]
        text_nodes = np.flatnonzero(
            keep_mask & (self.nodes.marks == NodeFlag.TEXT.value)
        ).tolist()
        for _, group in groupby(text_nodes, self.nodes.block.tolist().__getitem__):
            block_nodes = list(group)
            if text := " ".join(
                "".join([self.nodes.texts[node] for node in block_nodes]).split()
            ):
                pages[self.page[block_nodes[0]]].append((text, block_nodes))
        return pages

    def _title_levels(self) -> np.ndarray:
        """Return the level of each element's leading heading if body text follows it, else 0."""
        level = self.above(self.nodes.level).astype(np.int64)
        has_body_text = self.below(self.own_chars) > self.below(
            self.own_chars * (level > 0)
        )
        return level[self._first_runs()] * (has_body_text & ~self.is_root)

    def _first_runs(self) -> np.ndarray:
        text_indices = np.where(self.own_chars > 0, self.index, len(self.index) - 1)
        return np.minimum.accumulate(text_indices[::-1])[::-1]

    def _is_in_grid(self) -> np.ndarray:
        """Detect data table rows and cells, whose class and id describe the table, not the page."""
        is_table_part = self.has(NodeFlag.TABLE)
        parent = self.nodes.parent
        is_flat = is_table_part & (
            self.below(~self.has(NodeFlag.TABLE | NodeFlag.TEXT | NodeFlag.INLINE)) == 0
        )
        is_cell = is_flat & (self.below(is_table_part) == 1)
        is_data_table = is_flat & (self.below(self.of_children(is_cell) > 1) > 1)
        return self.above(is_data_table)[parent] > 0

    def _is_misnamed(self) -> np.ndarray:
        """Detect elements with a boilerplate class or id that wrap or form part of the article.

        A wrapper may be named after a sidebar it also contains, and page builders put every
        passage in a "widget". Trusting such names would strip all prose from the page.
        """
        nodes = self.nodes
        has = self.has
        root = self.root
        below = self.below

        def has_name_flag(flags: int) -> np.ndarray:
            return (nodes.by_class | nodes.by_id) & int(flags) > 0

        is_flagged_by_name = has_name_flag(_BOILERPLATE_FLAGS)
        is_flagged_by_tag = has(_BOILERPLATE_FLAGS & ~int(NodeFlag.FORM))
        is_headline = self._first(
            has(NodeFlag.HEADLINE) & (self.above(is_flagged_by_tag) == 0)
        )
        is_story = has(NodeFlag.ARTICLE) & (below(is_headline) > 0)
        is_candidate = (
            self.above(
                is_flagged_by_tag | (has_name_flag(NodeFlag.COMMENT) & ~is_story)
            )
            == 0
        )
        prose_chars = (
            (self.own_chars - nodes.link_chars)
            * is_candidate
            * (self.above(has(_TITLE_FLAGS)) == 0)
        )
        total_prose = below(prose_chars)
        unflagged_prose = below(prose_chars * (self.above(is_flagged_by_name) == 0))
        is_body = (
            (has(_CONTENT_FLAGS) | has_name_flag(_CONTENT_FLAGS))
            & ~is_flagged_by_name
            & is_candidate
        )
        is_container = is_body | (self.of_children(is_headline) > 0)
        lacks_prose = (10 * unflagged_prose < total_prose)[root] & (
            below(is_container * unflagged_prose)[root] == 0
        )

        is_boilerplate = is_flagged_by_name | is_flagged_by_tag
        is_sidebar_or_menu = has_name_flag(NodeFlag.SIDEBAR | NodeFlag.MENU)
        is_layout = is_sidebar_or_menu & (self.of_children(is_boilerplate) > 0)
        is_layout &= (
            2 * self._below_outside(is_boilerplate, prose_chars) > total_prose[root]
        )
        is_post = is_body & (has(NodeFlag.ARTICLE) | (self.title_level > 0))
        is_article = (
            lacks_prose
            & (is_post | is_story | is_layout)
            & (2 * total_prose > total_prose[root])
        )
        is_wrapper = (is_sidebar_or_menu | is_story) & (below(is_article) > 0)
        is_wrapper |= below(has(NodeFlag.MAIN) & is_candidate) > 0
        is_widget = has_name_flag(NodeFlag.SIDEBAR) & (
            2 * total_prose >= below(nodes.link_chars)
        )
        uses_page_builder = lacks_prose & (
            below(is_headline & (self.above(is_widget) > 0))[root] > 0
        )
        return (
            is_flagged_by_name
            & is_candidate
            & (is_wrapper | (is_widget & uses_page_builder))
        )

    def _has_generated_id(self) -> np.ndarray:
        """Detect sections whose id is the slug of their heading, where a sibling's id is too."""
        nodes = self.nodes
        id_is_slug = np.zeros(len(self.index), bool)
        anchored = np.flatnonzero((self.title_level > 0) & (nodes.anchor > 0))
        heading_hashes = [
            slug_hash(nodes.texts[node]) for node in self._first_runs()[anchored]
        ]
        id_is_slug[anchored] = nodes.anchor[anchored] == heading_hashes
        is_self_titled = (nodes.by_id & _SELF_TITLED_FLAGS > 0) & (
            nodes.by_id & int(NodeFlag.PLAIN) > 0
        )
        return (
            id_is_slug
            & ~is_self_titled
            & (self._of_peers(id_is_slug & (nodes.by_id == 0)) > 0)
        )

    def _is_inline_box(self) -> np.ndarray:
        """Detect inline elements with a boilerplate class that share their block with no other text."""
        nodes = self.nodes
        block_chars = np.bincount(self.nodes.block, self.own_chars)
        has_boilerplate_class = (nodes.by_class & _BOILERPLATE_FLAGS > 0) & (
            nodes.by_class & int(NodeFlag.PLAIN) > 0
        )
        is_standalone = self.below(self.own_chars) >= block_chars[nodes.block]
        return (
            self.has(NodeFlag.INLINE)
            & has_boilerplate_class
            & is_standalone
            & (self.above(self.has(_TEXT_BLOCK_FLAGS)) == 0)
        )

    def _of_peers(self, values: np.ndarray, by_shape: bool = False) -> np.ndarray:
        """Sum ``values`` over each titled element's other siblings with the same heading level."""
        titled = np.flatnonzero(self.title_level)
        totals = np.zeros(len(values))
        kind = self.nodes.shape if by_shape else self.has(NodeFlag.SECTION)
        keys = (self.nodes.parent << 3 | self.title_level & 7) << 32 | kind
        group_ids = np.unique(keys[titled], return_inverse=True)[1]
        totals[titled] = (
            np.bincount(group_ids, values[titled])[group_ids] - values[titled]
        )
        return totals

    def _doubted_names(self) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of prose-like elements whose class and id may only describe their topic."""
        nodes = self.nodes
        has = self.has
        own_chars = self.own_chars
        plain_class, plain_id = (
            flags & int(NodeFlag.PLAIN) > 0 for flags in (nodes.by_class, nodes.by_id)
        )
        explicit_flags = (
            nodes.marks | nodes.by_class * plain_class | nodes.by_id * plain_id
        )
        is_boilerplate = explicit_flags & _BOILERPLATE_FLAGS > 0
        sum_content = partial(self._below_outside, is_boilerplate)
        outside_text_block = self.above(has(_TEXT_BLOCK_FLAGS)) == 0
        is_byline = outside_text_block & (own_chars > 0) & (own_chars < _BYLINE_CHARS)
        in_title = self.above(has(NodeFlag.HEADING)) > 0
        is_prose = 2 * sum_content(nodes.link_chars * ~in_title) < sum_content(
            own_chars * ~in_title
        )
        n_non_prose = sum_content(is_byline | has(NodeFlag.HAS_CONTROL))
        is_prose &= has(NodeFlag.INLINE) | (
            3 * n_non_prose < sum_content((own_chars > 0) & ~in_title)
        )
        has_peer = self._of_peers(~is_boilerplate & ~plain_id) > 0
        is_ambiguous = is_prose | in_title
        return is_ambiguous & ~plain_class, is_ambiguous & (
            ~plain_id | in_title | has_peer
        )

    def _below_outside(self, is_boundary: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Like ``below``, but exclude the subtrees of descendants marked by ``is_boundary``."""
        layer_offset = self.above(is_boundary).astype(np.int64) * len(values)
        order = layer_offset.argsort(kind="stable")
        keys = (layer_offset + self.index)[order]
        prefix_sums = np.append(0, values[order].cumsum())
        start, end = (
            keys.searchsorted(layer_offset + bound)
            for bound in (self.index, self.nodes.end)
        )
        return prefix_sums[end] - prefix_sums[start]

    def _surroundings(self, non_link_chars: np.ndarray) -> dict[str, np.ndarray]:
        """Compute each node's position relative to the boilerplate, headline and densest text."""
        has = self.has
        # Some sites wrap the whole page in a form, or give the wrapper a misleading class or id.
        is_first_headline = self._first(
            has(NodeFlag.HEADLINE)
            & (self.above(has(NodeFlag.HEADER | NodeFlag.COMMENT)) == 0)
        )
        is_wrapper = self.below(is_first_headline) > self.of_children(
            is_first_headline
        ) * ~has(_CONTENT_FLAGS)
        is_wrapper |= has(NodeFlag.FORM) & (
            self.below(has(_CONTENT_FLAGS | NodeFlag.MENU | NodeFlag.FOOTER)) > 0
        )
        is_boilerplate = has(_BOILERPLATE_FLAGS) & ~is_wrapper
        in_boilerplate = self.above(is_boilerplate) > 0
        in_non_header_boilerplate = (
            self.above(is_boilerplate & has(_BOILERPLATE_FLAGS & ~int(NodeFlag.HEADER)))
            > 0
        )
        own_content_chars = non_link_chars * ~in_boilerplate
        content_chars = self.below(own_content_chars)
        content_share = _safe_ratio(content_chars, content_chars[self.root])
        is_body = (
            has(_CONTENT_FLAGS)
            & ~in_boilerplate
            & ~has(_TITLE_FLAGS | NodeFlag.PARAGRAPH | NodeFlag.INLINE)
        )
        is_article = has(NodeFlag.ARTICLE) & ~in_boilerplate

        is_headline_candidate = ~in_non_header_boilerplate & (
            self.below(non_link_chars) > 0
        )
        is_headline_candidate &= ~in_boilerplate | (self.above(is_body) > 0)
        is_headline = has(NodeFlag.HEADLINE) & is_headline_candidate
        lacks_headline = self.below(is_headline)[self.root] == 0
        is_headline |= self._first(
            has(NodeFlag.HEADING) & is_headline_candidate & lacks_headline
        )
        is_story = self._sections(is_headline, content_chars)
        child_block_chars = self.of_children(self.of_children(own_content_chars))
        content_score = self._share_of_best(
            child_block_chars + self.of_children(child_block_chars) / 2
        )
        is_chapter = (
            self._of_peers(~in_non_header_boilerplate, by_shape=True) > 0
        ) & ~in_non_header_boilerplate
        has_most_content = content_share > 0.5
        has_story = self.below(is_story) > 0
        # Candidates for the article's container element, one mask per heuristic.
        candidates = {
            "top_story": self._share_of_best(content_chars * is_story) == 1,
            "richest": self._share_of_best(content_score) == 1,
            "core": self._smallest(has_most_content),
            "core_with_story": self._smallest(has_most_content & has_story),
            "body_with_story": self._smallest(self.below(is_body & has_story) > 0),
            "top_article": is_article & (has_most_content | has_story),
        }
        container_features, n_votes = {}, 0
        for name, is_container in candidates.items():
            is_container = self._with_chapters(is_container, is_chapter)
            container_features[f"beside_{name}"] = self._is_beside(is_container)
            container_features[f"in_{name}"] = (
                self.above(is_container) + self.below(is_container) > 0
            ) & ~in_non_header_boilerplate
            n_votes += container_features[f"in_{name}"].astype(int)

        features = {
            "free_share": content_share,
            "in_furniture": in_boilerplate,
            "in_side_matter": in_non_header_boilerplate,
            "in_article": self.above(is_article),
            "in_body": self.above(is_body),
            "in_series": self.above(
                is_body & (self.of_children(is_body)[self.nodes.parent] > 1)
            ),
            "in_rich": self.above(content_score > 0.5),
            "in_titled": self.above(self.title_level > 0),
            "in_chapter": self.above(is_chapter),
            "chapter_peers": self.above(self._of_peers(~in_non_header_boilerplate)),
            "holds_body": self.below(is_body),
            "beside_article": self._is_beside(is_article),
            "beside_body": self._is_beside(is_body),
            "beside_headline": self._is_beside(is_headline),
            "beside_first_story": self._is_beside(self._first(is_story)),
            **container_features,
            "n_votes": n_votes,
            "share_of_story": _safe_ratio(
                self.below(content_chars * is_story), content_chars
            )[self.root],
            "under_headline": self.above(self.of_children(is_headline)),
            "headlines_before": self.before(is_headline) + self.below(is_headline),
            "page_has_headline": ~lacks_headline,
            "page_furniture": self.below(is_boilerplate)[self.root],
            **self._doubts(own_content_chars),
        }
        return {
            **features,
            "n_beside": sum(v for name, v in features.items() if "beside" in name),
        }

    def _doubts(self, own_content_chars: np.ndarray) -> dict[str, np.ndarray]:
        """Compute features for the unreliable classes and ids on each node and its ancestors."""
        is_unreliable = self.doubted > 0
        is_plain = self.doubted & int(NodeFlag.PLAIN) > 0
        trusted_chars = own_content_chars * (self.above(is_unreliable) == 0)
        is_trailing = is_unreliable & (
            self.before(trusted_chars) == self.below(trusted_chars)[self.root]
        )
        has_id_flags = self.by_id > 0
        return {
            "in_named_by_id": self.above(has_id_flags),
            "in_doubted": self.above(is_unreliable),
            "in_doubted_plain": self.above(is_unreliable & is_plain),
            "in_doubted_ending": self.above(is_trailing),
            "in_doubted_plain_ending": self.above(is_trailing & is_plain),
            "in_anchored_peer": self.above(
                has_id_flags & (self._of_peers(self.has(NodeFlag.HAS_ID)) > 0)
            ),
        }

    def _with_chapters(self, mask: np.ndarray, is_chapter: np.ndarray) -> np.ndarray:
        """Extend ``mask`` to the parent of every chapter that contains a selected node."""
        return mask | (self.of_children(is_chapter & (self.below(mask) > 0)) > 0)

    def _smallest(self, mask: np.ndarray) -> np.ndarray:
        return mask & (self.of_children(mask) == 0)

    def _sections(self, is_title: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """Find the innermost elements that contain both a title and other text."""
        is_titled = (self.below(is_title) > 0) & (chars > self.below(chars * is_title))
        return is_titled & (
            self.of_children((self.below(is_title) > 0) & ~is_titled) > 0
        )

    def _first(self, mask: np.ndarray) -> np.ndarray:
        return mask & (self.before(mask) == 0)

    def _share_of_best(self, values: np.ndarray) -> np.ndarray:
        return _safe_ratio(
            values, np.maximum.reduceat(values, np.flatnonzero(self.is_root))[self.page]
        )

    def _is_beside(self, mask: np.ndarray) -> np.ndarray:
        """Find nodes whose page has selected nodes, but none in their own subtree or ancestors."""
        n_selected = self.below(mask)
        return (n_selected[self.root] > 0) & (n_selected == 0) & (self.above(mask) == 0)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
