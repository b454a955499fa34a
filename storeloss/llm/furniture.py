"""Detect web page boilerplate: menus, notices, adverts, forms and reader comments.

Text density alone cannot distinguish a long comment from the article. Boilerplate text is
therefore counted as link text, which gives it a density of zero.
"""

import re
from collections import defaultdict
from collections.abc import Iterator

from storeloss.llm.dom import CONTAINER_TAGS, FORMATTING_TAGS, HEADING_TAGS, Node, names

# Lines up to this length are treated as labels, such as a name or a date.
MAX_LABEL_CHARS = 40

_MAX_ADVERT_CHARS = 400
_MAX_LABEL_SEARCH_NODES = 30

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = names("aside dialog footer header menu nav")
_BOILERPLATE_ROLES = names(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
_BOILERPLATE_KEYWORDS = names(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment"
    " commentlist comments consent cookie cookies copyright discussion disqus foot footer gdpr"
    " login masthead menu modal nav navbar navigation newsletter notice pager pagination popup"
    " promo recommended related replies reply respond share sharing side sidebar signup social"
    " sponsor sponsored subscribe toolbar topbar widget"
)
_ARTICLE_KEYWORDS = names("article entry post story")
# Modifier classes such as "has-sidebar" or "tag-cookies" do not identify the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:^|\s)(?:\S*[-_])?(?:has|with|no|tag|category)[-_]\S*"
)
_CLASS_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Patterns that identify boilerplate by its heading or first line.
_CLOSING_HEADING_PATTERN = re.compile(
    r"(?i)\W*(\d+ responses|(\d+ |readers?'? |user )?(comments?|replies)|leave a (reply|comment)"
    r"|related (articles|posts|stories))[\W\d]*"
)
_ADVERT_PATTERN = re.compile(r"(?i)\W*(advertisement|sponsored)\W*")
_BYLINE_PATTERN = re.compile(r"(?i)\b(wrote|says|ago)\b|\d\d?[-./:]\d\d")


def mark_boilerplate(nodes: list[Node]) -> None:
    """Set the ``furniture`` flag on boilerplate nodes and their descendants that contain text."""
    page_chars = nodes[0].chars
    content_ancestors = set()
    for node in reversed(nodes):
        if node.tag in ("h1", "main") or node in content_ancestors:
            content_ancestors.update((node, node.parent))

    def is_page_wrapper(node: Node) -> bool:
        if node.tag in ("form", "article") and node.chars > max(0.9 * page_chars, 500):
            return True
        return node in content_ancestors and node.chars > 0.5 * page_chars

    for parent in filter(lambda node: node.children, nodes):
        containers = [
            child
            for child in parent.children
            if _is_multiline_container(child) and child not in content_ancestors
        ]
        candidates = {
            *_find_adverts_and_comments(nodes, containers),
            *_find_closing_sections(nodes, parent.children),
        }
        for node in parent.children:
            likely_boilerplate = (
                node in candidates or _has_boilerplate_name(node)
            ) and not is_page_wrapper(node)
            node.furniture = (
                parent.furniture
                or likely_boilerplate
                or _has_boilerplate_tag_or_role(node)
            )


def _has_boilerplate_tag_or_role(node: Node) -> bool:
    # A header inside an article contains the headline rather than the site's masthead.
    matches_tag = node.tag in _BOILERPLATE_TAGS and not (
        node.tag == "header" and node.in_content
    )
    return matches_tag or node.attributes.get("role") in _BOILERPLATE_ROLES


def _has_boilerplate_name(node: Node) -> bool:
    # Per the HTML standard, a nested article is related content such as a comment.
    if node.tag == "form" or (node.tag == "article" and node.parent.in_article):
        return True
    if not node.attributes or node.tag in FORMATTING_TAGS or node.tag in HEADING_TAGS:
        return False
    classes_and_id = _MODIFIER_CLASS_PATTERN.sub(
        "", f"{node.classes} {node.attributes.get('id', '')}"
    )
    words = {word.lower() for word in _CLASS_WORD_PATTERN.findall(classes_and_id)}
    is_masthead = "header" in words and not (
        node.in_content or words & _ARTICLE_KEYWORDS
    )
    return is_masthead or bool(words & _BOILERPLATE_KEYWORDS)


def _is_multiline_container(node: Node) -> bool:
    return (
        node.tag in CONTAINER_TAGS or node.tag == "li"
    ) and node.last_line > node.line


def _find_adverts_and_comments(
    nodes: list[Node], containers: list[Node]
) -> Iterator[Node]:
    """Yield siblings that are labelled as adverts, or share a structure and start with a byline."""
    comments_by_structure = defaultdict(list)
    for container in containers:
        label_nodes = _get_label_nodes(nodes, container)
        text = " ".join(node.text for node in label_nodes)
        if container.chars <= _MAX_ADVERT_CHARS and _ADVERT_PATTERN.fullmatch(text):
            yield container
        elif container.children[0].tag not in HEADING_TAGS and (
            _BYLINE_PATTERN.search(text)
            or any(
                node.in_link or node.parent.tag in ("cite", "time")
                for node in label_nodes
            )
        ):
            comments_by_structure[
                container.tag, *(child.tag for child in container.children[:2])
            ].append(container)
    yield from (
        container
        for group in comments_by_structure.values()
        if len(group) > 1
        for container in group
    )


def _find_closing_sections(nodes: list[Node], siblings: list[Node]) -> Iterator[Node]:
    """Yield siblings from a heading like "3 Comments" until the next of equal or higher rank."""
    section_heading_tag = None
    for node in siblings:
        if node.tag in HEADING_TAGS and node.tag <= (section_heading_tag or "h6"):
            text = " ".join(
                text_node.text.strip() for text_node in _get_label_nodes(nodes, node)
            )
            section_heading_tag = (
                node.tag
                if node.tag != "h1" and _CLOSING_HEADING_PATTERN.fullmatch(text)
                else None
            )
        if section_heading_tag:
            yield node


def _get_label_nodes(nodes: list[Node], element: Node) -> list[Node]:
    """Return the text nodes of an element's first line if it is short enough to be a label."""
    leading_nodes = nodes[
        element.index : min(element.end, element.index + _MAX_LABEL_SEARCH_NODES)
    ]
    text_nodes = [
        node
        for node in leading_nodes
        if node.text and node.chars and node.line == element.line
    ]
    return (
        text_nodes if sum(node.chars for node in text_nodes) <= MAX_LABEL_CHARS else []
    )
