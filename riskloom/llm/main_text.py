"""Main content extraction from web pages by scoring the element tree.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors
with a weight that decays at each level. A container's score is discounted by its link density.
The article is the top-scoring container plus any siblings that continue it. Pages are
independent, so this is a single pass without a shuffle.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column

from riskloom.llm.batches import apply_text_kernel
from riskloom.llm.page_tree import PARAGRAPH_TAGS, TextBlock, Element, parse_html

# The fraction of a paragraph's score added to its parent, its grandparent, and so on.
ANCESTOR_SHARES = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Tag names and class or id words that indicate main content, and the score bonus for a match.
CONTENT_WORDS = frozenset("article content entry main post story".split())
CONTENT_BONUS = 25
# A sibling qualifies by score if it reaches both this minimum and this fraction of the best's.
MIN_SIBLING_SCORE = 8
SIBLING_SCORE_RATIO = 0.2
MAX_PROSE_LINK_DENSITY = 0.33
MIN_MENU_LINK_DENSITY = 0.75
_PROSE_TAGS = PARAGRAPH_TAGS | {"dl", "figure", "ol", "section", "table", "tr", "ul"}


def main_text(html: Column | str = "html") -> Column:
    """Extract the article from a full HTML page as plain text, with blank lines between blocks.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and user comments
    are removed. Character references are decoded and whitespace within a block is collapsed to a
    single space. If containers tie, the first is used. A page that is null, empty or entirely
    boilerplate yields an empty string.
    """
    return apply_text_kernel(
        lambda pages: pa.array(map(extract, pages.to_pylist()), pa.string()),
        "string",
        html,
    )


def extract(html: str) -> str:
    """Extract the article text from a single page."""
    elements, blocks = parse_html(html)
    boilerplate = _find_boilerplate(elements, blocks)
    blocks = [block for block in blocks if block.owner not in boilerplate]
    text_length = _sum_by_element(elements, blocks, lambda block: len(block.text))
    link_length = _sum_by_element(elements, blocks, lambda block: block.linked)
    link_density = {
        element: link_length[element] / max(text_length[element], 1)
        for element in elements
    }

    scores = _score_containers(blocks, text_length)
    best = max(
        scores,
        key=lambda element: scores[element] * (1 - link_density[element]),
        default=None,
    )
    if best is None or (
        link_density[best] >= MIN_MENU_LINK_DENSITY and not best.article
    ):
        return ""
    best = content_root = best.article or best
    while best.parent and text_length[best.parent] == text_length[best]:
        best = best.parent
    subtree_scores = _sum_by_element(elements, blocks, _score_block)

    def is_continuation(sibling: Element) -> bool:
        is_similar = sibling.tag in _PROSE_TAGS or (
            best.names and sibling.names == best.names
        )
        return link_density[sibling] <= MAX_PROSE_LINK_DENSITY and (
            sibling.tag == "h1"
            or (is_similar and not content_root.article)
            or subtree_scores[sibling]
            >= max(MIN_SIBLING_SCORE, SIBLING_SCORE_RATIO * subtree_scores[best])
        )

    def is_menu(element: Element) -> bool:
        return (
            element.tag in ("div", "ol", "ul")
            and link_density[element] >= MIN_MENU_LINK_DENSITY
        )

    selected = {best, content_root}
    for element in elements[1:]:
        is_sibling = element.parent is best.parent
        if (element.parent in selected and not is_menu(element)) or (
            is_sibling and is_continuation(element)
        ):
            selected.add(element)
    return "\n\n".join(block.text for block in blocks if block.owner in selected)


def _score_block(block: TextBlock) -> float:
    """Score a block as 1, plus 1 per comma, plus up to 3 for length, scaled down if very short."""
    comma_count = sum(map(block.text.count, ",，、،"))
    return (1 + comma_count + min(len(block.text) / 100, 3)) * min(
        len(block.text) / 25, 1
    )


def _score_containers(
    blocks: Sequence[TextBlock], text_length: Mapping[Element, int]
) -> dict[Element, float]:
    """Score the nearest ancestors of every paragraph, before the link density discount.

    A plain wrapper around a single paragraph is treated as part of that paragraph.
    """

    def has_content_hint(element: Element) -> bool:
        return not CONTENT_WORDS.isdisjoint(element.names | {element.tag})

    scores = Counter()
    for block in blocks:
        ancestor = (
            block.owner.parent if block.owner.tag in PARAGRAPH_TAGS else block.owner
        )
        while (
            ancestor.parent
            and text_length[ancestor] == len(block.text)
            and not has_content_hint(ancestor)
        ):
            ancestor = ancestor.parent
        block_score = _score_block(block)
        for weight in ANCESTOR_SHARES:
            scores[ancestor] += block_score * weight
            if not (ancestor := ancestor.parent):
                break
    return {
        element: score + CONTENT_BONUS * has_content_hint(element)
        for element, score in scores.items()
    }


def _find_boilerplate(
    elements: Sequence[Element], blocks: Sequence[TextBlock]
) -> set[Element]:
    """Return the elements flagged as likely boilerplate, along with their descendants.

    A flagged element other than a header is exempt if it is or wraps an ``article``, ``h1`` or
    ``main`` element and holds most of the page's non-link text.
    """
    non_link_length = _sum_by_element(
        elements, blocks, lambda block: len(block.text) - block.linked
    )
    wrappers = set()
    for element in reversed(elements):
        if element in wrappers or element.tag in ("article", "h1", "main"):
            wrappers |= {element, element.parent}
    boilerplate = set()
    for element in elements:
        is_wrapper = (
            element in wrappers
            and 2 * non_link_length[element] > non_link_length[elements[0]]
        )
        is_exempt = is_wrapper and element.tag != "header"
        if element.parent in boilerplate or (element.is_suspect and not is_exempt):
            boilerplate.add(element)
    return boilerplate


def _sum_by_element(
    elements: Sequence[Element],
    blocks: Sequence[TextBlock],
    metric: Callable[[TextBlock], float],
) -> dict[Element, float]:
    """Sum ``metric`` over all blocks in each element's subtree."""
    totals = dict.fromkeys(elements, 0)
    for block in blocks:
        totals[block.owner] += metric(block)
    for element in reversed(elements[1:]):
        totals[element.parent] += totals[element]
    return totals
