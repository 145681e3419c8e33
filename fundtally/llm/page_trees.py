"""Parse HTML into a tree of block elements with text blocks as leaves, and extract features for each node."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their role in text extraction.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s
    samp small source span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset("area base br col embed hr input link meta param track".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LANDMARK_TAGS = frozenset("article aside footer form header main nav".split())
# Open elements that each start tag implicitly closes. Any block element also closes <p> and <head>.
_IMPLICIT_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLICIT_END_TAGS |= {"tr": ("td", "th", "tr")}

# Common keywords in class, id and role attributes, grouped by typical role. The model learns their weights.
_KEYWORDS_BY_ROLE = {
    "body": "article articlebody blog body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination tags toolbar topbar",
    "header": "banner brand hdr head header logo masthead top",
    "footer": "bottom colophon contentinfo copyright foot footer ftr imprint legal",
    "side": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay paywall popup",
    "advert": "ad ads adsbygoogle adv advert advertisement advertising promo promotion sponsor sponsored",
    "action": "login newsletter search share sharing signup social subscribe",
    "comment": "comment comments discussion disqus feedback replies reply respond response responses",
}
_ROLE_BY_KEYWORD = {
    keyword: role
    for role, keywords in _KEYWORDS_BY_ROLE.items()
    for keyword in keywords.split()
}
_IDENTIFIER_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_BOILERPLATE_PHRASE_RE = re.compile(
    r"©|rights reserved|cookies|advertis|sponsored|subscribe|\bcomments?\b|\breply\b|\bsays:"
)
_SHORT_BLOCK_CHARS = 200


@dataclass(slots=True)
class Node:
    """An element or ``text`` block, listed in document order. ``stop`` is the exclusive end index of its subtree."""

    tag: str
    parent: int
    depth: int
    landmark: str = ""
    names: tuple[str, ...] = ()
    text: str = ""
    n_chars: int = 0
    n_linked: int = 0
    has_controls: bool = False
    stop: int = 0


class _TreeBuilder(HTMLParser):
    """HTML parser that tolerates unclosed and unmatched tags. Skips hidden content and elements without text."""

    def __init__(self) -> None:
        super().__init__()
        self.nodes, self.title = [Node("#page", 0, 0)], ""
        self._open, self._n_open = [0], Counter()
        self._pieces: list[str] = []
        self._n_linked, self._in_link = 0, False
        self._unshown: list[str] = []
        self._hidden_from: int | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _FORM_CONTROL_TAGS:
            self.nodes[self._open[-1]].has_controls = True
        if self._unshown or tag in _NON_TEXT_TAGS:
            self._unshown += [tag] * (tag not in _VOID_TAGS)
        elif tag in _INLINE_TAGS:
            self._in_link |= tag == "a" and any(name == "href" for name, _ in attrs)
        elif tag in _VOID_TAGS:
            self._pieces.append(" ")
        else:
            self._open_element(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in self._unshown:
            while self._unshown.pop() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif self._n_open[tag]:
            self._unshown.clear()
            while self._close_element() != tag:
                pass
        elif tag in _HEADING_TAGS and self.nodes[self._open[-1]].tag in _HEADING_TAGS:
            self._close_element()
        elif tag in ("p", "br"):
            self._pieces.append(" ")

    def handle_data(self, data: str) -> None:
        if self._unshown == ["title"]:
            self.title += data
        elif not self._unshown and self._hidden_from is None:
            self._pieces.append(data)
            self._n_linked += self._in_link * len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base implementation may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            parent = self.nodes[self._open[-1]]
            n_linked = min(self._n_linked, len(text))
            leaf = Node(
                "#text",
                self._open[-1],
                parent.depth + 1,
                parent.landmark,
                (),
                text,
                len(text),
                n_linked,
            )
            self.nodes.append(leaf)
            self._finish(leaf)
        self._pieces, self._n_linked = [], 0

    def _open_element(self, tag: str, attributes: dict[str, str]) -> None:
        self._end_block()
        while self.nodes[self._open[-1]].tag in (
            "p",
            "head",
            *_IMPLICIT_END_TAGS.get(tag, ()),
        ):
            self._close_element()
        parent = self.nodes[self._open[-1]]
        node = Node(
            tag,
            self._open[-1],
            parent.depth + 1,
            tag if tag in _LANDMARK_TAGS else parent.landmark,
        )
        if attributes:
            identifiers = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            node.names = tuple(
                dict.fromkeys(
                    word.lower() for word in _IDENTIFIER_WORD_RE.findall(identifiers)
                )
            )
            is_hidden = "hidden" in attributes or _HIDDEN_STYLE_RE.search(
                attributes.get("style", "")
            )
            if is_hidden and self._hidden_from is None and tag not in ("html", "body"):
                self._hidden_from = node.depth
        self._open.append(len(self.nodes))
        self._n_open[tag] += 1
        self.nodes.append(node)

    def _close_element(self) -> str:
        self._end_block()
        node, self._in_link = self.nodes[self._open.pop()], False
        self._n_open[node.tag] -= 1
        if node.depth == self._hidden_from:
            self._hidden_from = None
        self._finish(node)
        if not node.n_chars:
            self.nodes.pop()
        return node.tag

    def _finish(self, node: Node) -> None:
        parent, node.stop = self.nodes[node.parent], len(self.nodes)
        parent.n_chars += node.n_chars
        parent.n_linked += node.n_linked
        parent.has_controls |= node.has_controls

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._close_element()
        self._end_block()
        self.nodes[0].stop = len(self.nodes)


def _relative_position(idx: int, node: Node, other_idx: int, nodes: list[Node]) -> str:
    if idx <= other_idx:
        return (
            "is" if idx == other_idx else "above" if other_idx < node.stop else "before"
        )
    return "within" if idx < nodes[other_idx].stop else "after"


def _guess_headline_and_article(nodes: list[Node], title: str) -> tuple[int, int]:
    """Return the likely node indices of the headline and article container. The headline index is 0 if not found."""
    headlines = []
    content_scores = Counter()
    weights = [1.0] * len(nodes)
    for idx, node in enumerate(nodes):
        parent = nodes[node.parent]
        # Weight text by its nearest ancestor that has a landmark tag or a role keyword.
        roles = (
            {node.tag}
            if node.tag in _LANDMARK_TAGS
            else {
                _ROLE_BY_KEYWORD[name]
                for name in node.names
                if name in _ROLE_BY_KEYWORD
            }
        )
        weights[idx] = (
            (16 if roles <= {"article", "main", "body"} else 1 / 16)
            if roles
            else weights[node.parent]
        )
        if node.text and (
            parent.tag == "h1"
            or (parent.tag in _HEADING_TAGS and title.startswith(node.text))
        ):
            headlines.append(
                (
                    node.landmark in ("article", "main"),
                    title.startswith(node.text),
                    node.n_chars,
                    -idx,
                )
            )
        elif node.text:
            container_idx = parent.parent if parent.tag == "p" else node.parent
            content_scores[container_idx] += weights[idx] * (
                node.n_chars - node.n_linked
            )
    if not headlines:
        return 0, max(content_scores, key=content_scores.get, default=0)
    article_idx = headline_idx = -max(headlines)[-1]
    following_blocks = (
        idx for idx in range(headline_idx + 1, len(nodes)) if nodes[idx].text
    )
    lead_idx = next(
        (
            idx
            for idx in following_blocks
            if nodes[idx].n_chars > 2 * nodes[idx].n_linked
        ),
        headline_idx,
    )
    while nodes[article_idx].stop <= lead_idx:
        article_idx = nodes[article_idx].parent
    return headline_idx, article_idx


def parse_page(html: str) -> tuple[list[Node], list[list[str]]]:
    """Parse a page and return its nodes, root first, along with each node's features."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    nodes = builder.nodes
    headline_idx, article_idx = _guess_headline_and_article(
        nodes, " ".join(builder.title.split())
    )
    n_non_link_chars = max(nodes[0].n_chars - nodes[0].n_linked, 1)
    sibling_counts = Counter((node.parent, node.tag, node.names[:1]) for node in nodes)
    has_content_landmark = any(node.tag in ("article", "main") for node in nodes)

    def extract_features(idx: int, node: Node) -> list[str]:
        tag = f"{nodes[node.parent].tag} text" if node.text else node.tag
        kind = "text" if node.text else "line" if node.stop == idx + 2 else "box"
        to_headline = (
            _relative_position(idx, node, headline_idx, nodes)
            if headline_idx
            else "none"
        )
        to_article = _relative_position(idx, node, article_idx, nodes)
        features = [
            f"{tag} at headline {to_headline}",
            f"{tag} at story {to_article}",
            f"{kind} at {to_headline} {to_article}",
            f"{kind} in {node.landmark} of {has_content_landmark}",
            f"{kind} links {5 * node.n_linked // max(node.n_chars, 1)}",
            f"{kind} size {node.n_chars.bit_length() // 2}",
        ]
        if node.text:
            is_boilerplate = (
                node.n_chars < _SHORT_BLOCK_CHARS
                and _BOILERPLATE_PHRASE_RE.search(node.text.lower())
            )
            return [*features, "stock phrase"] if is_boilerplate else features
        features += [
            f"{tag} under {nodes[node.parent].landmark}",
            f"{tag} {kind} among {min(sibling_counts[node.parent, node.tag, node.names[:1]], 3)} {to_article == 'within'}",
            f"{kind} share {4 * (node.n_chars - node.n_linked) // n_non_link_chars} {to_article in ('before', 'after')}",
        ]
        is_main_container = to_headline == "above" or (
            not headline_idx and to_article in ("is", "above")
        )
        features += [f"controls {is_main_container}"] * node.has_controls + [
            f"named {name}" for name in node.names
        ]
        roles = sorted({_ROLE_BY_KEYWORD.get(name, "") for name in node.names})
        return features + [f"means {role} {is_main_container}" for role in roles]

    return nodes, [extract_features(idx, node) for idx, node in enumerate(nodes)]
