"""Parse HTML pages into block-level DOM trees and extract features for each node.

A page's nodes are its body, the block elements that contain visible text, and the text runs between them.
Inline markup is merged into its text run. Unclosed and unmatched tags are repaired much as browsers repair them.
"""

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape

import numpy as np

# Tag groups: page layout, prose, tables, elements whose text is ignored, and raw text (content that isn't markup).
_LAYOUT_TAGS = "div section article main nav aside header footer form fieldset dialog menu center address td".split()
_PROSE_TAGS = "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre figure figcaption details summary hr".split()
_TABLE_TAGS = "table caption thead tbody tfoot tr th".split()
_IGNORED_TAGS = {
    "template",
    "svg",
    "canvas",
    "object",
    "audio",
    "video",
    "select",
    "button",
    "label",
}
_RAW_TEXT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "iframe",
    "noscript",
    "noframes",
)
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_CONTROL_TAGS = {"input", "select", "button"}

# The open elements that each start tag implicitly closes. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "caption"},
}

# Keywords in class, id and role attributes that indicate main content, the page frame and clutter, respectively.
_HINT_KEYWORDS = (
    r"article|content|main|body|post|entry|story|text|prose",
    r"nav|menu|(?:bread)?crumb|side|rail|widget|head(?:er)?\b|mast|foot(?:er)?\b|banner|toolbar|topbar|pagin|pager|"
    r"complementary|contentinfo|copyright|legal|meta\b|byline|tags\b",
    r"comment|repl[yi]|respon[ds]e?s?\b|discuss|ads?\b|adv(?:ert|\b)|sponsor|promo|cookie|consent|gdpr|notice|"
    r"alert|popup|modal|share|sharing|social|related|recommend|popular|trending|newsletter|subscri|signup|login",
)
_CONTENT_HINT = 1
_FRAME_HINT = 2
_CLUTTER_HINT = 4
_HIDDEN = 8

_NODE_KIND_CODES = {
    name: code
    for code, name in enumerate(
        ["#text", "#body", *_LAYOUT_TAGS, *_PROSE_TAGS, *_TABLE_TAGS]
    )
}
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?![\w-])[^>]*>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HINT_PATTERNS = [
    re.compile(rf"\b(?:{words})", re.IGNORECASE) for words in _HINT_KEYWORDS
]
_WORD_BREAK_PATTERN = re.compile(r"[_\d]|(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate to eight digits: that is already outside the Unicode range, and Python refuses to parse thousands of digits.
_NUMERIC_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_NODE_FIELDS = (
    "parent",
    "depth",
    "kind",
    "hints",
    "chars",
    "linked",
    "sentence",
    "titled",
    "controls",
    "end",
)
_CONTROLS_AT = _NODE_FIELDS.index("controls")
_END_AT = _NODE_FIELDS.index("end")


def _decode_entities(text: str) -> str:
    return (
        unescape(_NUMERIC_REFERENCE_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )


def _extract_hints(attributes: str) -> int:
    hints = 0
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            words = _WORD_BREAK_PATTERN.sub(" ", value)
            hints |= sum(
                1 << bit
                for bit, pattern in enumerate(_HINT_PATTERNS)
                if pattern.search(words)
            )
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            hints |= _HIDDEN
    return hints


class _DomParser:
    """Parses pages one at a time, appending their nodes to a flat list in pre-order."""

    def __init__(self):
        self.nodes: list[list[int]] = []
        self.texts: list[str] = []
        self._known_hints = {"": 0}
        self._open = []
        self._open_names = Counter()
        self._blocks = []
        self._run = []
        self._linked = 0
        self._silenced = 0
        self._title = ""

    def read(self, html: str) -> None:
        self._push("#body", _NODE_KIND_CODES["#body"], 0)
        self._title, position = "", int(
            html.startswith("\N{ZERO WIDTH NO-BREAK SPACE}")
        )
        while markup := _MARKUP_PATTERN.search(html, position):
            self._text(html[position : markup.start()])
            position = markup.end()
            closing_slash, tag, attributes = markup.groups("")
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
                if tag == "title" and not self._title:
                    self._title = " ".join(
                        _decode_entities(html[position : end_match.start()]).split()
                    )
                position = end_match.end()
            elif tag:
                self._start(tag, attributes)
        self._text(html[position:])
        self._end("#body")

    def _start(self, tag: str, attributes: str) -> None:
        kind = _NODE_KIND_CODES.get(tag)
        if kind:
            self._end_run()
            while (
                open_tag := self._blocks[-1][0]
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_tag)
        elif tag == "a":
            self._end("a")
        elif tag == "br":
            self._text(" ")
        elif tag in _CONTROL_TAGS:
            self.nodes[self._blocks[-1][1]][_CONTROLS_AT] = 1
        if (
            tag in _VOID_TAGS
            or tag in ("html", "body")
            or (tag == "svg" and attributes.endswith("/"))
        ):
            return
        if (hints := self._known_hints.get(attributes)) is None:
            hints = self._known_hints[attributes] = _extract_hints(attributes)
        if tag in _IGNORED_TAGS:
            hints |= _HIDDEN
        if kind or hints & _HIDDEN or tag == "a" or self._open_names.get(tag):
            self._push(tag, kind, hints)

    def _push(self, tag: str, kind: int | None, hints: int) -> None:
        self._open.append((tag, kind, hints & _HIDDEN))
        self._open_names[tag] += 1
        self._silenced += hints & _HIDDEN
        if kind:
            parent = self._blocks[-1][1] if self._blocks else len(self.nodes)
            self.nodes.append(
                [parent, len(self._blocks), kind, hints, 0, 0, 0, 0, 0, 0]
            )
            self._blocks.append((tag, len(self.nodes) - 1))

    def _end(self, tag: str) -> None:
        if tag in _NODE_KIND_CODES:
            self._end_run()
        popped_tag = None
        while popped_tag != tag and self._open_names.get(tag):
            popped_tag, kind, hidden = self._open.pop()
            if kind:
                self._end_run()
                node_index = self._blocks.pop()[1]
                self.nodes[node_index][_END_AT] = len(self.nodes)
                if node_index == len(self.nodes) - 1 and self._blocks:
                    self.nodes[self._blocks[-1][1]][_CONTROLS_AT] |= self.nodes.pop()[
                        _CONTROLS_AT
                    ]
            self._open_names[popped_tag] -= 1
            self._silenced -= hidden

    def _text(self, text: str) -> None:
        if text and not self._silenced:
            self._run.append(_decode_entities(text))
            if self._open_names.get("a"):
                self._linked += len(text.strip())

    def _end_run(self) -> None:
        if not self._run:
            return
        if text := " ".join("".join(self._run).split()):
            matches_title = 3 * len(text) > len(self._title) and text in self._title
            fields = [
                len(text),
                min(self._linked, len(text)),
                text[-1] in ".!?。",
                matches_title,
                0,
                len(self.nodes) + 1,
            ]
            self.nodes.append(
                [
                    self._blocks[-1][1],
                    len(self._blocks),
                    _NODE_KIND_CODES["#text"],
                    0,
                    *fields,
                ]
            )
            self.texts.append(text)
        self._run, self._linked = [], 0


class DomForest:
    """The nodes of a batch of pages, stored as arrays in document order. A page's root is its own `parent`.

    `leaves` indexes the text nodes, and `texts` holds their content, with entities decoded and whitespace collapsed.
    """

    def __init__(self, pages: Iterable[str]):
        parser = _DomParser()
        for html in pages:
            parser.read(html)
        self._fields = dict(
            zip(
                _NODE_FIELDS,
                np.array(parser.nodes, np.int64).reshape(-1, len(_NODE_FIELDS)).T,
            )
        )
        self.parent, self.depth, self._end = (
            self._fields[name] for name in ("parent", "depth", "end")
        )
        self.roots = np.flatnonzero(self.depth == 0)
        self.page = np.cumsum(self.depth == 0) - 1
        self.leaves = np.flatnonzero(self._is("#text"))
        self.texts = parser.texts

    def within(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree, including the node itself."""
        prefix_sums = np.r_[0, np.cumsum(values)]
        return prefix_sums[self._end] - prefix_sums[:-1]

    def _under(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors, including the node itself, for which `mask` is true."""
        return np.cumsum(
            mask - np.bincount(self._end[mask], minlength=len(mask) + 1)[:-1]
        )

    def _in_page(self, values: np.ndarray) -> np.ndarray:
        return self.within(values)[self.roots][self.page]

    def _is(self, *tags: str) -> np.ndarray:
        return np.isin(self._fields["kind"], [_NODE_KIND_CODES[tag] for tag in tags])

    def _best(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the highest-scoring node of its page. Ties go to the first."""
        return np.lexsort((-scores, self.page))[self.roots][self.page]

    def _bearing(self, targets: np.ndarray) -> np.ndarray:
        """Encode each node's position relative to its page's target node: before, ancestor, self, descendant, after."""
        nodes = np.arange(len(targets))
        return np.select(
            [
                self._end <= targets,
                nodes < targets,
                nodes == targets,
                nodes < self._end[targets],
            ],
            range(4),
            4,
        )

    def _nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self for which `mask` is true, falling back to its root."""
        ancestors = np.where(mask, np.arange(len(mask)), self.parent)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def observations(self) -> tuple[np.ndarray, int]:
        """Return the active feature indices of each node and the total number of features."""
        kind = self._fields["kind"]
        hints = self._fields["hints"]
        parent = self.parent
        own_nonlink_chars = self._fields["chars"] - self._fields["linked"]
        chars, nonlink_chars, run_counts = (
            self.within(self._fields["chars"]),
            self.within(own_nonlink_chars),
            self.within(self._is("#text")),
        )
        text_fraction = nonlink_chars / np.maximum(self._in_page(own_nonlink_chars), 1)

        # Where the markup declares content: nowhere, in an enclosing element, elsewhere, in an article or a nested one.
        article_depth = self._under(self._is("article"))
        main_depth = self._under(self._is("main") | (hints == _CONTENT_HINT))
        content_location = np.where(
            article_depth, np.minimum(article_depth, 2) + 2, main_depth > 0
        )
        content_location += 2 * (
            (content_location == 0) & (self._in_page(content_location) > 0)
        )

        heading_scores = (
            2 * (self._under(self._is("h1")) > 0) + 2 * self._fields["titled"]
        ) * (own_nonlink_chars > 0)
        headline = self._best(
            heading_scores
            + (heading_scores > 0)
            * ((content_location != 2) + text_fraction[parent[parent]] / 2)
        )
        headline_relation = np.where(
            heading_scores[headline] > 0, self._bearing(headline), 5
        )

        # A form or a class like "has-sidebar" that encloses the headline or main element also wraps the article.
        has_boilerplate_markup = (hints >= _FRAME_HINT) | self._is(
            "nav", "aside", "header", "footer", "form", "dialog", "menu"
        )
        is_wrapper = (headline_relation == 1) | (self.within(self._is("main")) > 0)
        in_boilerplate = self._under(has_boilerplate_markup & ~is_wrapper) > 0
        in_clutter = self._under((hints >= _CLUTTER_HINT) & ~is_wrapper) > 0

        container = self._nearest(self._is(*_LAYOUT_TAGS) & (run_counts > 1))
        main_container_relation = self._bearing(
            self._best(
                np.bincount(
                    container, own_nonlink_chars * ~in_boilerplate, len(container)
                )
            )
        )
        headline_container_relation = np.where(
            headline_relation < 5, self._bearing(container[headline]), 5
        )
        role = np.select(
            [self._is("#text"), self._is(*_PROSE_TAGS, *_TABLE_TAGS)], range(2), 2
        )
        link_density_bin = np.digitize(
            1 - nonlink_chars / np.maximum(chars, 1), [0.01, 0.3, 0.6, 0.9]
        )
        first_run_chars = np.r_[self._fields["chars"][self.leaves], 0][
            np.searchsorted(self.leaves, np.arange(len(kind)))
        ]
        _, sibling_group, group_sizes = np.unique(
            parent * len(_NODE_KIND_CODES) + kind,
            return_inverse=True,
            return_counts=True,
        )

        # Categorical features as (values, cardinality). Those in the second list are crossed with the node's role.
        base_features = [
            (kind, len(_NODE_KIND_CODES)),
            (kind[parent], len(_NODE_KIND_CODES)),
            (main_container_relation * 6 + headline_container_relation, 30),
        ]
        role_features = [
            (hints + 8 * is_wrapper, 16),
            (1 * in_boilerplate + in_clutter, 3),
            (content_location, 5),
            (headline_relation, 6),
            (headline_container_relation, 6),
            (main_container_relation, 5),
            (link_density_bin, 5),
            (link_density_bin[parent], 5),
            (np.digitize(chars, [10, 25, 60, 150, 400]), 6),
            (np.digitize(text_fraction, [0.02, 0.1, 0.3, 0.6, 0.9]), 6),
            (np.digitize(run_counts, [2, 3, 5, 10]), 5),
            (
                np.digitize(
                    self.within(self._fields["sentence"]) / np.maximum(run_counts, 1),
                    [0.01, 0.6],
                ),
                3,
            ),
            ((self.within(self._fields["controls"]) > 0) & ~is_wrapper, 2),
            (
                np.digitize(group_sizes[sibling_group], [2, 3])
                + 3 * ((first_run_chars < 40) & (run_counts > 1)),
                6,
            ),
        ]
        columns, sizes = zip(
            *base_features,
            *((values * 3 + role, size * 3) for values, size in role_features),
        )
        return np.stack(columns, axis=1) + np.cumsum([0, *sizes[:-1]]), sum(sizes)
