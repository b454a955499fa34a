"""Parse HTML, including malformed markup, into a list of nodes in document order."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser


def names(text: str) -> frozenset[str]:
    """Split a whitespace-separated string into a set of names."""
    return frozenset(text.split())


HEADING_TAGS = names("h1 h2 h3 h4 h5 h6")
CONTAINER_TAGS = names("body main article section div center td form")
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | names(
        "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer"
        " header hgroup hr legend li menu nav ol p pre summary table tbody tfoot th thead tr ul"
    )
)
FORMATTING_TAGS = names("b big code em font i mark s small span strong sub sup tt u")
_VOID_TAGS = names(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = names(
    "audio button canvas datalist iframe noscript object script select style svg template textarea"
    " title video"
)

# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": names("p li"),
    **dict.fromkeys(("dt", "dd"), names("p dt dd")),
    **dict.fromkeys(("td", "th"), names("p td th")),
    "tr": names("p td th tr"),
    **dict.fromkeys(("tbody", "tfoot"), names("p td th tr thead tbody caption")),
    **dict.fromkeys((*HEADING_TAGS, "p"), HEADING_TAGS | {"p"}),
    "br": frozenset(),
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Node:
    """A DOM element, or a text node if ``tag`` is empty.

    The node's subtree covers indices ``[index, end)``, contains ``chars`` characters, and spans
    page lines ``line`` through ``last_line``. ``children`` excludes nodes that contain no text.
    """

    tag: str
    index: int
    parent: "Node | None"
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    end: int = 0
    chars: int = 0
    line: int = 0
    last_line: int = 0
    in_link: bool = False
    in_article: bool = False
    in_content: bool = False
    furniture: bool = False

    @property
    def classes(self) -> str:
        return self.attributes.get("class", "")


def parse_page(html: str) -> list[Node]:
    """Return the page's visible nodes, starting with the body. Character references are decoded."""
    builder = _TreeBuilder()
    # Older parsers raise on unknown marked sections, which browsers treat as comments.
    builder.feed(
        html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}").replace("<![", "<! [")
    )
    builder.close()
    for node in reversed(builder.nodes):
        node.children.reverse()
        if parent := node.parent:
            parent.end = max(parent.end, node.end)
        if parent and node.chars:
            parent.children.append(node)
            parent.chars += node.chars
            parent.line, parent.last_line = node.line, max(
                parent.last_line, node.last_line
            )
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", 0, None, end=1)]
        # Stack of open elements: (tag, node or None if invisible, depth of the nearest block).
        self.stack = [("body", self.nodes[0], 0)]
        self.depths: dict[str, list[int]] = {}
        self.lines = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            while self.stack[block_depth := self.stack[-1][2]][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close_from(block_depth)
            self.lines += self.stack[-1][1] is not None
        elif tag == "a":
            self.handle_endtag(tag)
        node = self._element(tag, {name: value or "" for name, value in attrs})
        if tag not in _VOID_TAGS:
            depth = len(self.stack)
            self.depths.setdefault(tag, []).append(depth)
            opens_scope = tag in BLOCK_TAGS or tag in _IGNORED_TAGS
            self.stack.append((tag, node, depth if opens_scope else self.stack[-1][2]))

    def handle_endtag(self, tag):
        depths = self.depths.get(tag)
        if not depths:
            self.lines += tag in ("p", "br")
        elif tag not in FORMATTING_TAGS or depths[-1] > self.stack[-1][2]:
            self._close_from(depths[-1])

    def handle_data(self, data):
        if parent := self.stack[-1][1]:
            node = self._append("", parent)
            node.text, node.chars = data, len(data.strip())
            node.line = node.last_line = self.lines

    def _close_from(self, depth: int) -> None:
        while len(self.stack) > depth:
            tag, node, _ = self.stack.pop()
            self.depths[tag].pop()
            self.lines += tag in BLOCK_TAGS and node is not None

    def _append(self, tag: str, parent: Node) -> Node:
        node = Node(tag, len(self.nodes), parent, end=len(self.nodes) + 1)
        node.in_link, node.in_content = parent.in_link, parent.in_content
        self.nodes.append(node)
        return node

    def _element(self, tag: str, attrs: dict[str, str]) -> Node | None:
        parent = self.stack[-1][1]
        if parent is None or tag in _IGNORED_TAGS or (attrs and _is_hidden(attrs)):
            return None
        node = self._append(tag, parent)
        node.attributes = attrs
        node.in_link |= tag == "a" and "href" in attrs
        node.in_article = parent.in_article or tag == "article"
        node.in_content |= tag in ("article", "main") or attrs.get("role") == "main"
        return node


def _is_hidden(attrs: dict[str, str]) -> bool:
    hidden_style = _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    return "hidden" in attrs or attrs.get("aria-hidden") == "true" or bool(hidden_style)
