"""Extract the main text of web pages using composite text density (Sun, Song and Liao 2011).

A node's density is its characters per tag, discounted for links. The node with the highest sum of
child densities locates the main content. The minimum density on the path from that node to the
body is the threshold: additional sections must reach it to be included, and link lists inside the
article are dropped if they fall below it.
"""

from collections.abc import Iterator
from itertools import groupby
from math import e, log
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from storeloss.llm import frames
from storeloss.llm.dom import BLOCK_TAGS, CONTAINER_TAGS, Node, parse_page
from storeloss.llm.furniture import MAX_LABEL_CHARS, mark_boilerplate
from storeloss.session import ship_package

# Multiplier for density sums inside an element marked up as content. It is applied again to the
# container of the first paragraph after a headline.
_CONTENT_FACTOR = 4.0
# Fraction of the highest density sum that paragraphs elsewhere need to count as a continuation.
_CONTINUATION_SHARE = 0.25
_LINK_LIST_SHARE = 0.6
_MIN_NAV_BAR_LINKS = 3


def extract_main_text(html_column: str = "html") -> Column:
    """Extract each page's article, removing markup, menus, sidebars, notices, forms and comments.

    Each block becomes one line, with whitespace collapsed to single spaces. Null, empty and
    boilerplate-only pages produce an empty string. Pages are parsed independently and in full,
    with no limit on length or nesting depth. Density sum ties are broken by document order.
    """
    ship_package(SparkSession.active())

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py()) for page in pages], pa.string()
        )

    return extract(frames.sanitize_text(html_column))


def extract_page_text(html: str) -> str:
    """Extract the main text of a single page. See :func:`extract_main_text`."""
    nodes = parse_page(html)
    mark_boilerplate(nodes)
    blocks = groupby(_DensityStats(nodes).content(), attrgetter("line"))
    lines = (
        " ".join("".join(node.text for node in block).split()) for _, block in blocks
    )
    return "\n".join(filter(None, lines))


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_share: float
) -> float:
    """Compute characters per tag, scaled by a log factor that penalizes link text and link tags."""
    if chars == link_chars:
        return 0.0
    tags = max(tags, 1)
    link_penalty = chars / (chars - link_chars) * link_chars + page_link_share * chars
    inverse_link_ratio = chars / max(link_chars, 1) * tags / max(link_tags, 1)
    # Keep the log base at e or above so densities stay stable on pages with very few links.
    return chars / tags * log(inverse_link_ratio, log(link_penalty + e**e))


class _DensityStats:
    """Link counts, densities and density sums for one page, stored by node index."""

    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        self.link_chars = [0] * len(nodes)
        self.links = [int(node.tag == "a") for node in nodes]
        # Inline formatting tags do not break up text, so they are not counted.
        tag_counts = [int(node.tag == "a" or node.tag in BLOCK_TAGS) for node in nodes]
        for node in nodes[:0:-1]:
            index = node.index
            parent_index = node.parent.index
            if node.in_link or node.furniture:
                self.link_chars[index] = node.chars
            self.link_chars[parent_index] += self.link_chars[index]
            self.links[parent_index] += self.links[index]
            tag_counts[parent_index] += tag_counts[index]

        page_link_share = self.link_chars[0] / max(nodes[0].chars, 1)
        counts = zip(
            map(attrgetter("chars"), nodes), tag_counts, self.link_chars, self.links
        )
        self.density = [
            composite_density(*node_counts, page_link_share) for node_counts in counts
        ]
        self.sums = [0.0] * len(nodes)
        for node in nodes[1:]:
            factor = _CONTENT_FACTOR if node.parent.in_content else 1
            self.sums[node.parent.index] += factor * self.density[node.index]
        for container in set(self._lead_containers()):
            self.sums[container.index] *= _CONTENT_FACTOR

    def content(self) -> Iterator[Node]:
        """Yield the article's text nodes in document order."""
        best_node = self.nodes[max(range(len(self.nodes)), key=self.sums.__getitem__)]
        path = [best_node]
        while path[-1].parent:
            path.append(path[-1].parent)
        threshold = min(self.density[node.index] for node in path)
        # The best node may be a single long paragraph or section, so use its enclosing element.
        articles = [node for node in path if node.tag == "article"]
        content_root = (
            articles or [node for node in path if node.tag in CONTAINER_TAGS]
        )[0]
        path_nodes = set(path)
        content_nodes = {
            content_root,
            *self._under_the_same_headline(content_root, threshold),
        }

        index = selection_end = 0
        while index < len(self.nodes):
            node = self.nodes[index]
            is_dense = self.density[index] >= threshold
            if node not in path_nodes and (
                node.furniture or (not is_dense and self._is_link_list(node))
            ):
                index = node.end
                continue
            if index >= selection_end and node.tag:
                is_continuation = (
                    is_dense
                    and node not in path_nodes
                    and self._continues(node, content_root, best_node)
                )
                if node in content_nodes or is_continuation:
                    selection_end = node.end
            elif index < selection_end and node.text:
                yield node
            index += 1

    def _lead_containers(self) -> Iterator[Node]:
        """Yield the nearest multiline container of the first paragraph after each headline."""
        headline_end = len(self.nodes)
        for node in self.nodes:
            if self.density[node.index] == 0:
                continue
            if node.tag == "h1":
                headline_end = node.end
            elif node.index >= headline_end and (
                node.tag == "p" or len(node.text) > MAX_LABEL_CHARS
            ):
                headline_end = len(self.nodes)
                while node.parent and (
                    node.tag not in CONTAINER_TAGS or node.line == node.last_line
                ):
                    node = node.parent
                yield node

    def _under_the_same_headline(
        self, content_root: Node, threshold: float
    ) -> Iterator[Node]:
        """Yield the preceding sibling headline and, if it comes first, the content under it."""
        if content_root.tag in ("body", "article", "main"):
            return
        siblings = [node for node in content_root.parent.children if not node.furniture]
        preceding = (
            node
            for node in siblings[: siblings.index(content_root)]
            if not self.links[node.index]
        )
        headlines = [
            node
            for node in preceding
            if "h1" in (n.tag for n in (node, *node.children))
        ]
        yield from headlines[-1:]
        if headlines == siblings[:1] and content_root.parent.tag != "body":
            for node in siblings:
                is_prose = (
                    not self.links[node.index] or self.density[node.index] >= threshold
                )
                if node.tag not in CONTAINER_TAGS or (
                    is_prose and _has_same_tag_and_classes(node, content_root)
                ):
                    yield node

    def _is_link_list(self, node: Node) -> bool:
        num_links = self.links[node.index]
        link_share = self.link_chars[node.index] / max(node.chars, 1)
        if node.tag in ("div", "section", "ul", "ol"):
            return num_links > 0 and (
                link_share > _LINK_LIST_SHARE or node.parent.tag == "body"
            )
        return (
            node.tag in ("p", "td")
            and num_links >= _MIN_NAV_BAR_LINKS
            and link_share > _LINK_LIST_SHARE
        )

    def _continues(self, node: Node, content_root: Node, best_node: Node) -> bool:
        """Return whether a dense element outside the content root belongs to the same article."""
        if (
            content_root.tag in ("article", "main")
            or node.in_content != content_root.in_content
        ):
            return False
        has_high_score = (
            self.sums[node.index] >= _CONTINUATION_SHARE * self.sums[best_node.index]
        )
        return (
            (
                _has_same_tag_and_classes(node, content_root)
                and (bool(node.classes) or node.tag == "section")
            )
            or (has_high_score and sum(child.tag == "p" for child in node.children) > 1)
            or (
                node.parent is content_root.parent
                and node.tag == "p"
                and node.parent.tag != "body"
            )
        )


def _has_same_tag_and_classes(node: Node, other: Node) -> bool:
    return (node.tag, node.classes) == (other.tag, other.classes)
