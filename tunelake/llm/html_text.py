"""Extract the main text of web pages by composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). Each element's density is its
characters per tag, penalized by its proportion of links. The container with the highest sum of child densities is the
top candidate for the article. The minimum density on the path from the top candidate to the body is the threshold that
siblings along this path must meet to be included in the article.

Density alone can't distinguish an advert or a reader's comment from a short paragraph. Elements whose markup identifies
them as boilerplate still count towards their ancestors' densities, but are never selected.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tunelake.llm.arrays import apply_kernel
from tunelake.llm.corpus import sanitize_text
from tunelake.llm.dom import HEADING_TAGS, INLINE_TAGS, Element, parse

# Tags, ARIA roles, and class or id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disclaimer discussion foot footer gdpr masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as `has-sidebar` or `tag-cookies` describe a property of an element, not its role.
_MODIFIER_PREFIXES = ("has-", "no-", "with-", "category-", "tag-")

# Text content elements propagate their density sums to the enclosing container and are never the top candidate.
_TEXT_BLOCK_TAGS = HEADING_TAGS | {
    "blockquote",
    "dl",
    "figure",
    "ol",
    "p",
    "pre",
    "table",
    "ul",
}
_TEXT_CONTENT_TAGS = (
    _TEXT_BLOCK_TAGS
    | INLINE_TAGS
    | {"br", "caption", "dd", "dt", "figcaption", "li", "tbody", "thead", "th", "tr"}
)
_FORMATTING_TAGS = INLINE_TAGS - {"a", "button", "img", "input", "select"} | {"br"}

# On a page without links the logarithm's base tends to 1, and a single word would score as high as a paragraph.
_MIN_LINK_RATIO = 0.1
# A sibling container with a different tag or class needs this fraction of the top candidate's density sum.
_MIN_SIBLING_RATIO = 0.5
# Score multiplier for an `article` element with a title, so that a long comment thread doesn't outscore it.
_TITLED_ARTICLE_WEIGHT = 5


@dataclass
class _ElementStats:
    """Statistics for an element's subtree, including the element itself."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    has_title: bool = False
    has_main: bool = False
    in_article: bool = False
    is_furniture: bool = False
    density: float = 0.0
    density_sum: float = 0.0


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a log factor that falls to zero as links dominate characters and tags."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * link_chars
        + page_link_ratio * chars
        + math.e
    )
    return (
        chars
        / tags
        * math.log(
            max(1.0, chars / max(link_chars, 1) * tags / max(link_tags, 1)), base
        )
    )


def _direct_text_lengths(element: Element) -> list[int]:
    return [len(child.strip()) for child in element.children if isinstance(child, str)]


def _is_article(element: Element) -> bool:
    return element.tag in ("article", "main") or element.attributes.get("role") in (
        "article",
        "main",
    )


class _ParsedPage:
    """A parsed page with statistics for each element."""

    def __init__(self, markup: str):
        self._elements = parse(markup)
        self._of = {element: _ElementStats() for element in self._elements}
        self._body = self._of[self._elements[0]]
        self._count()
        for element in self._elements[1:]:
            stats = self._of[element]
            parent_stats = self._of[element.parent]
            stats.in_article = parent_stats.in_article or _is_article(element)
            stats.is_furniture = parent_stats.is_furniture or self._declares_furniture(
                element
            )
        self._weigh()

    def _count(self) -> None:
        for element in reversed(self._elements):
            stats = self._of[element]
            stats.chars += sum(_direct_text_lengths(element))
            stats.has_title |= element.tag == "h1"
            stats.has_main |= element.tag == "main" or (
                stats.has_title and _is_article(element)
            )
            if element.tag == "a" and "href" in element.attributes:
                stats.link_chars, stats.link_tags = stats.chars, stats.link_tags + 1
            if parent_stats := self._of.get(element.parent):
                parent_stats.chars += stats.chars
                parent_stats.link_chars += stats.link_chars
                parent_stats.tags += stats.tags + (element.tag not in _FORMATTING_TAGS)
                parent_stats.link_tags += stats.link_tags
                parent_stats.has_title |= stats.has_title
                parent_stats.has_main |= stats.has_main

    def _declares_furniture(self, element: Element) -> bool:
        stats = self._of[element]
        attributes = element.attributes
        if stats.has_main:
            return False
        style = attributes.get("style", "").replace(" ", "").lower()
        is_hidden = (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or "display:none" in style
        )
        if (
            is_hidden
            or element.tag in _BOILERPLATE_TAGS
            or attributes.get("role") in _BOILERPLATE_ROLES
        ):
            return True
        names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
        words = {
            word.lower()
            for name in names
            if not name.startswith(_MODIFIER_PREFIXES)
            for word in _WORD.findall(name)
        }
        if element.tag == "header" or "header" in words:
            return not (stats.in_article or words & {"article", "entry", "post"})
        # Some sites wrap the whole page in a form, or in an element that is named after its layout.
        wraps_page = stats.has_title and 2 * stats.chars > self._body.chars
        return (
            element.tag == "form" or not words.isdisjoint(_BOILERPLATE_WORDS)
        ) and not wraps_page

    def _weigh(self) -> None:
        link_ratio = max(
            _MIN_LINK_RATIO, self._body.link_chars / max(self._body.chars, 1)
        )
        for element in reversed(self._elements):
            stats = self._of[element]
            stats.density = composite_density(
                stats.chars, stats.tags, stats.link_chars, stats.link_tags, link_ratio
            )
            if stats.is_furniture or stats.link_chars == stats.chars:
                stats.density_sum = 0.0
                continue
            stats.density_sum += sum(
                composite_density(chars, 1, 0, 0, link_ratio)
                for chars in _direct_text_lengths(element)
            )
            if stats.density_sum and element.parent:
                contribution = (
                    stats.density_sum
                    if element.tag in _TEXT_CONTENT_TAGS
                    else min(stats.density, stats.density_sum)
                )
                # A cell that holds most of a table is a layout column, and must outscore the enclosing container.
                self._of[element.parent].density_sum += (
                    contribution / 2 if element.tag == "table" else contribution
                )

    def _belongs(
        self,
        sibling: Element | str,
        path_node: Element,
        top_candidate: Element,
        threshold: float,
    ) -> bool:
        """Check whether a sibling of a node on the path from `top_candidate` to the body is part of the article."""
        if isinstance(sibling, str) or not (stats := self._of[sibling]).density_sum:
            return False
        is_direct_sibling = (
            path_node is top_candidate and path_node.parent.tag != "body"
        )
        if sibling.tag in HEADING_TAGS:
            return is_direct_sibling or (
                path_node is top_candidate
                and sibling.tag == "h1"
                and not self._of[top_candidate].has_title
            )
        tag = path_node.tag
        css_class = path_node.attributes.get("class")
        is_similar = (sibling.tag, sibling.attributes.get("class")) == (
            tag,
            css_class,
        ) and (css_class or tag == "section")
        is_large = (
            stats.density_sum
            >= _MIN_SIBLING_RATIO * self._of[top_candidate].density_sum
        )
        # A top candidate with its own title is treated as a complete article.
        is_continuation = not self._of[top_candidate].has_title and (
            is_large or (is_direct_sibling and sibling.tag in _TEXT_BLOCK_TAGS)
        )
        return stats.density >= threshold and bool(is_similar or is_continuation)

    def _claim(self, element: Element) -> float:
        stats = self._of[element]
        return stats.density_sum * (
            _TITLED_ARTICLE_WEIGHT
            if element.tag == "article" and stats.has_title
            else 1
        )

    def main_parts(self) -> list[Element]:
        """Return the subtrees that make up the article, in document order."""
        containers = (
            element
            for element in self._elements
            if element.tag not in _TEXT_CONTENT_TAGS
        )
        top_candidate = max(containers, key=self._claim)
        if not self._of[top_candidate].density_sum:
            return []
        path = list(top_candidate.path_to_body())
        threshold = min(self._of[element].density for element in path)
        # An enclosing `article` element marks the article's bounds, so short parts like headings are safe to include.
        article_root = next(
            (element for element in path if element.tag == "article"), top_candidate
        )
        parts = {article_root}
        for path_node in path[path.index(article_root) : -1]:
            if _is_article(path_node):
                break
            siblings = (
                child for child in path_node.parent.children if child is not path_node
            )
            parts.update(
                sibling
                for sibling in siblings
                if self._belongs(sibling, path_node, top_candidate, threshold)
            )
        return [element for element in self._elements if element in parts]

    def blocks(self, root: Element) -> Iterator[str]:
        """Yield the text of each block under `root`, with boilerplate removed and whitespace collapsed."""
        texts, stack = [], [None, root]
        while stack:
            node = stack.pop()
            if node is None:
                if block := " ".join("".join(texts).split()):
                    yield block
                texts = []
            elif isinstance(node, str):
                texts.append(node)
            else:
                stats = self._of[node]
                boundary = [] if node.tag in INLINE_TAGS else [None]
                is_link_list = (
                    boundary
                    and node.tag != "p"
                    and stats.link_tags > 1
                    and 5 * stats.link_chars > 4 * stats.chars
                )
                stack += (
                    boundary
                    if stats.is_furniture or is_link_list
                    else [*boundary, *reversed(node.children), *boundary]
                )


def main_text(markup: str) -> str:
    """Return the main text of a page, one block per line."""
    page = _ParsedPage(markup.removeprefix("\ufeff"))
    return "\n".join(block for part in page.main_parts() for block in page.blocks(part))


def extract_main_text(pages_df: DataFrame, *, html_column: str = "html") -> DataFrame:
    """Add each full HTML page's main `text` and its length in code points, `n_chars`, without a shuffle.

    The text is empty if the page is null, empty or contains only links and boilerplate. Malformed HTML is repaired much
    as a browser would repair it, plain text is treated as one block, and ties between candidates go to the first in
    document order. Rows are processed independently, so duplicate rows get the same text. Existing `text` and `n_chars`
    columns are overwritten, and empty input produces empty output.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, html_batch.to_pylist()), pa.string())

    extracted_df = pages_df.withColumn(
        "text",
        apply_kernel(lambda: extract_batch, sanitize_text(html_column), "string"),
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))
