"""Main-text extraction using tag-path ratios (Wu et al., 2013).

Article paragraphs share a root-to-leaf tag path with long, punctuated text, whereas menus and teasers have many
short nodes. Each path's ratios are combined into one score, smoothed across neighboring blocks and thresholded.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame

from ratecast.llm.frames import with_text_columns
from ratecast.llm.html_blocks import (
    HEADINGS,
    Block,
    Element,
    with_ancestors,
    parse_blocks,
    with_descendants,
)
from ratecast.llm.page_furniture import select_article_blocks, remove_boilerplate

_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？،؛؟।]")
# Gaussian weights for blocks up to two positions away.
_KERNEL = {distance: math.exp(-(distance**2) / 2) for distance in range(-2, 3)}
# Paths more than this many steps apart do not affect each other during smoothing.
_MAX_PATH_DISTANCE = 4
_MAX_LINK_DENSITY = 0.7
# Comments and teasers are repeated containers that each have a short label, such as a name or a date.
_MAX_LABEL_CHARS = 60
_MAX_CONTAINER_DEPTH = 3
_LISTING_DISCOUNT = 0.2
_MAX_OPENING_BLOCKS = 3
_PAGE_TAGS = ("", "html", "body")
_PROSE_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_FLOWING_TAGS = _PROSE_TAGS - {"td"} | {"dl", "ol", "ul"}


def extract_main_text(
    pages: DataFrame, *, html: str = "html", threshold: float = 0.4
) -> DataFrame:
    """Add ``text``, the main text extracted from each full page, and ``n_chars``, its length in code points.

    Character references are decoded, whitespace within a block (including ``<br>``) is collapsed to one space, and
    blocks are joined in document order with a blank line. A path is selected if its smoothed score is at least
    ``threshold`` times the highest score; tied paths are treated equally. Null pages and pages without an article
    yield an empty string.
    """

    def extract_batch(batch: pa.Array) -> dict:
        texts = [html_to_main_text(page, threshold) for page in batch.to_pylist()]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return with_text_columns(
        pages, html, "text string, n_chars bigint", lambda: extract_batch
    )


def html_to_main_text(html: str, threshold: float = 0.4) -> str:
    """Return the text of the blocks on the selected paths, plus any interleaved headings, lists and tables."""
    elements, blocks = parse_blocks(html)
    blocks = remove_boilerplate(elements, blocks)
    article_blocks = select_article_blocks(blocks)
    blocks = _with_adjacent_body(article_blocks, blocks)
    scores = smooth_path_scores(blocks, compute_path_scores(blocks))
    max_score = max(scores.values(), default=0)
    if not max_score:
        return ""
    root_map = _map_content_roots(elements)
    selected = [
        block.element
        for block in blocks
        if scores[block.element.path] >= threshold * max_score and block.own_chars
    ]
    # If the top-scoring path's container also contains the headline, exclude everything outside that container.
    core = with_descendants(
        elements,
        (
            root_map[element]
            for element in selected
            if scores[element.path] == max_score
        ),
    )
    if any(element.tag == "h1" for element in core):
        selected = [element for element in selected if element in core]
    selected_paths = {element.path for element in selected}
    content_roots = _with_similar_containers(
        elements, {root_map[element] for element in selected}
    )
    content_elements = with_descendants(elements, content_roots)
    if len(blocks) > len(article_blocks):
        content_elements.update(block.element for block in article_blocks)
    low_content = _find_low_content_elements(elements, selected)
    selected_indices = [
        idx for idx, block in enumerate(blocks) if block.element.path in selected_paths
    ]
    # When paragraphs are direct children of the body, only other prose elements are included with them.
    has_page_level_root = any(root.tag in _PAGE_TAGS for root in content_roots)

    def is_main_content(idx: int, block: Block) -> bool:
        element = block.element
        if element.path in selected_paths and not element.box_no:
            return True
        if not block.is_heading and block.link_chars > _MAX_LINK_DENSITY * len(
            block.text
        ):
            return False
        # Exempt a short lead or a mid-article paragraph, since either may have its own container.
        if (
            element in low_content
            and idx > selected_indices[-1 if element.tag == "p" else 0]
        ):
            return False
        if element.tag in _PROSE_TAGS:
            return (
                element in content_elements
                or selected_indices[0] < idx < selected_indices[-1]
            )
        return (
            element.path in selected_paths
            or element in content_elements
            and not has_page_level_root
        )

    content_indices = [
        idx for idx, block in enumerate(blocks) if is_main_content(idx, block)
    ]
    opening_indices = (
        _find_headline_and_lead(blocks, content_indices, root_map)
        if content_indices
        else []
    )
    return "\n\n".join(blocks[idx].text for idx in opening_indices + content_indices)


def compute_path_scores(blocks: list[Block]) -> dict[int, float]:
    """Score each path by the geometric mean of its total and per-node text length and punctuation count.

    Link text is excluded from the length and reduces the score proportionally. A path within a listing of labeled
    containers scores as a fraction of one container, so a long comment thread cannot outscore the article.
    """
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.element.path].append(block)
    listings = _find_listings(blocks, blocks_by_path)
    scores = {}
    for path, nodes in blocks_by_path.items():
        total_chars = sum(len(node.text) for node in nodes)
        length = sum(node.own_chars for node in nodes)
        n_punct = 1 + sum(len(_PUNCTUATION.findall(node.text)) for node in nodes)
        scores[path] = (
            (length * length / len(nodes) * n_punct * n_punct / len(nodes)) ** 0.25
            * length
            / total_chars
        )
        if n_items := max(
            listings.get(container.path, 0)
            for container in _get_nearest_containers(nodes[0].element)
        ):
            scores[path] *= _LISTING_DISCOUNT / math.sqrt(n_items)
    return scores


def smooth_path_scores(
    blocks: list[Block], scores: dict[int, float]
) -> dict[int, float]:
    """Smooth scores across neighboring blocks, weighted by distance and path similarity, then average per path."""
    smoothed = defaultdict(list)
    for idx, block in enumerate(blocks):
        weighted_sum = total_weight = 0.0
        for offset, kernel_weight in _KERNEL.items():
            if 0 <= idx + offset < len(blocks):
                neighbor = blocks[idx + offset].element
                weight = kernel_weight * _path_similarity(block.element, neighbor)
                weighted_sum += weight * scores[neighbor.path]
                total_weight += weight
        smoothed[block.element.path].append(weighted_sum / total_weight)
    return {
        path: sum(values) / len(values) if scores[path] else 0.0
        for path, values in smoothed.items()
    }


def _with_adjacent_body(
    article_blocks: list[Block], blocks: list[Block]
) -> list[Block]:
    """Extend the article with the blocks that follow it if they contain the top-scoring path.

    Article markup is only a hint, as it may wrap just the headline and lead.
    """
    article_elements = {block.element for block in article_blocks}
    start = next(
        (idx for idx, block in enumerate(blocks) if block.element in article_elements),
        len(blocks),
    )
    extended = [
        block
        for block in blocks[start:]
        if block.element in article_elements or not block.element.article
    ]
    if len(extended) == len(article_blocks):
        return article_blocks
    scores = smooth_path_scores(extended, compute_path_scores(extended))
    best_block = max(extended, key=lambda block: scores[block.element.path])
    return article_blocks if best_block.element in article_elements else extended


def _find_low_content_elements(
    elements: list[Element], selected: list[Element]
) -> set[Element]:
    """Return an article's layout containers whose paths have no selected text, plus their plain paragraphs."""
    content_paths = {container.path for container in with_ancestors(selected)}
    low_content = set()
    for element in elements:
        is_layout_div = (
            element.tag == "div"
            and element.article
            and element.path not in content_paths
        )
        if element.parent in low_content and element.tag in ("div", "p"):
            low_content.add(element)
        elif (
            is_layout_div
            and element.parent.path in content_paths
            and element.parent.tag not in _PROSE_TAGS
        ):
            low_content.add(element)
    return low_content


def _path_similarity(left: Element, right: Element) -> float:
    """Return 1 for identical paths, halved for each trailing tag removed from either path to make them equal."""
    for steps in range(_MAX_PATH_DISTANCE + 1):
        if left.path == right.path and (not steps or left.box_no == right.box_no):
            return 0.5**steps
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
    return 0.0


def _get_nearest_containers(element: Element) -> list[Element]:
    """Return the element and its nearest ancestors, innermost first."""
    containers = [element]
    while containers[-1].parent and len(containers) <= _MAX_CONTAINER_DEPTH:
        containers.append(containers[-1].parent)
    return containers


def _find_listings(
    blocks: list[Block], blocks_by_path: dict[int, list[Block]]
) -> dict[int, int]:
    """Find repeated containers that each have a label alongside their text, and return their count per path."""
    label_paths, seen = defaultdict(set), set()
    for block in blocks:
        containers = _get_nearest_containers(block.element)
        if len(block.text) <= _MAX_LABEL_CHARS and (
            block.link_chars or not block.is_heading
        ):
            # A more deeply nested block only counts as a label if it is the container's first block.
            for container in containers[:2] + [
                container for container in containers[2:] if container not in seen
            ]:
                label_paths[container].add(block.element.path)
        seen.update(containers)
    listings = {}
    for path, nodes in blocks_by_path.items():
        for level in zip(
            *(_get_nearest_containers(node.element)[1:] for node in nodes), strict=True
        ):
            containers = set(level)
            if (
                len(containers) > 1
                and level[0].tag != "tr"
                and all(label_paths[item] - {path} for item in containers)
            ):
                listings[level[0].path] = max(
                    len(containers), listings.get(level[0].path, 0)
                )
    return listings


def _map_content_roots(elements: list[Element]) -> dict[Element, Element]:
    """Map each element to its content root: the enclosing article if there is one, otherwise its container."""
    root_map = {}
    for element in elements:
        root_map[element] = (
            root_map[element.parent]
            if element.tag in _FLOWING_TAGS
            else element.article or element
        )
    return root_map


def _with_similar_containers(
    elements: list[Element], content_roots: set[Element]
) -> set[Element]:
    """Expand the content roots to cover an article that is split across containers.

    Adds the parent of sibling roots that share a path, and same-path sibling sections whose parent has an ``h1``.
    """
    sibling_counts = Counter(
        (root.parent, root.path) for root in content_roots if root.tag != "article"
    )
    parents = {
        parent
        for (parent, _), count in sibling_counts.items()
        if count > 1 and parent.tag not in _PAGE_TAGS
    }
    headline_parents = {element.parent for element in elements if element.tag == "h1"}
    sections = (
        element
        for element in elements
        if element.tag == "section" and element.parent in headline_parents
    )
    return (
        content_roots
        | parents
        | {
            section
            for section in sections
            if (section.parent, section.path) in sibling_counts
        }
    )


def _find_headline_and_lead(
    blocks: list[Block], indices: list[int], root_map: dict[Element, Element]
) -> list[int]:
    """Return the indices of a headline and its lead that appear just before the content blocks at ``indices``."""
    headlines = [
        idx
        for idx in range(max(indices[0] - _MAX_OPENING_BLOCKS, 0), indices[0])
        if blocks[idx].is_headline
    ]
    if not headlines or any(blocks[idx].is_headline for idx in indices):
        return []
    headline_root = root_map[blocks[headlines[-1]].element]
    candidates = (
        idx
        for idx in range(headlines[-1], indices[0])
        if blocks[idx].element.tag in _PROSE_TAGS
    )
    return [
        idx
        for idx in candidates
        if root_map[blocks[idx].element] is headline_root and blocks[idx].own_chars
    ]
