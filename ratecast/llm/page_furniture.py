"""Use HTML markup to remove boilerplate (menus, sidebars, ads, etc.) and select the main article content."""

from __future__ import annotations

from collections import Counter

from ratecast.llm.html_blocks import Block, Element, with_ancestors, with_descendants

# Minimum fraction of the page's text that a suspect element without a headline must contain to count as a wrapper.
_MIN_WRAPPER_TEXT_RATIO = 0.8


def remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Filter out boilerplate blocks, keeping the headings in an article's own header."""
    boilerplate = _find_boilerplate(elements, blocks)
    h1_containers = with_ancestors(
        element for element in elements if element.tag == "h1"
    )
    headers = {
        element
        for element in boilerplate
        if (element in h1_containers and element.parent.landmark)
        or (element.tag == "header" and element.article)
    }
    excluded = with_descendants(elements, boilerplate - headers)
    header_elements = with_descendants(elements, headers)
    candidate_blocks = [block for block in blocks if block.element not in excluded]
    return [
        block
        for block in candidate_blocks
        if block.is_heading or block.element not in header_elements
    ]


def select_article_blocks(blocks: list[Block]) -> list[Block]:
    """Return the blocks of the page's primary article, or all blocks if the markup does not identify one."""
    return _select_primary_articles(_select_landmark_blocks(blocks))


def _find_boilerplate(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Return the boilerplate elements, excluding suspect elements that wrap the article.

    A suspect element (a form, or an element flagged only by its name) is treated as a wrapper if it:

    - contains the ``main`` element or an ``article`` with a headline;
    - contains most of the page's text and either is an ``article`` or has a headline; or
    - is a possible page wrapper that contains nearly all the text, with no article or headline alongside it.
    """
    known_boilerplate = with_descendants(
        elements, (element for element in elements if element.furniture)
    )
    char_counts = Counter()
    for block in blocks:
        char_counts[block.element] += (
            0 if block.element in known_boilerplate else block.own_chars
        )
    for element in reversed(elements[1:]):
        char_counts[element.parent] += char_counts[element]
    headlines = [block.element for block in blocks if block.is_headline]
    lead_article = [headline.article for headline in headlines[:1] if headline.article]
    main_containers = with_ancestors(
        [*lead_article, *(element for element in elements if element.tag == "main")]
    )
    h1_containers = with_ancestors(
        element for element in elements if element.tag == "h1"
    )
    content_containers = with_ancestors(
        element
        for element in elements
        if element.tag in ("article", "h1") and element not in known_boilerplate
    )

    def is_wrapper(element: Element) -> bool:
        text_ratio = char_counts[element] / max(char_counts[elements[0]], 1)
        if (
            element in main_containers
            or text_ratio > 0.5
            and (element in h1_containers or element.tag == "article")
        ):
            return True
        return (
            element.may_frame
            and text_ratio >= _MIN_WRAPPER_TEXT_RATIO
            and (element in content_containers or not content_containers)
        )

    return {
        element
        for element in elements
        if element.furniture or element.suspect and not is_wrapper(element)
    }


def _select_landmark_blocks(blocks: list[Block]) -> list[Block]:
    """Return the blocks in ``article`` or ``main`` if they include an ``h1`` or a third of the text, else all blocks."""
    landmark_blocks = [block for block in blocks if block.element.landmark]
    has_h1 = any(block.element.tag == "h1" for block in landmark_blocks)
    has_enough_text = 3 * sum(block.own_chars for block in landmark_blocks) >= sum(
        block.own_chars for block in blocks
    )
    return landmark_blocks if has_h1 or has_enough_text else blocks


def _select_primary_articles(blocks: list[Block]) -> list[Block]:
    """Filter out secondary ``article`` elements such as comments and teasers.

    An article is secondary if it is nested in one with body text, or appears alongside one with body text and a headline.
    """
    articles_with_body = {
        block.element.article for block in blocks if not block.is_heading
    } - {None}
    primary_articles = articles_with_body & {
        block.element.article for block in blocks if block.is_headline
    }

    def is_primary(article: Element | None) -> bool:
        return (
            article in primary_articles
            if primary_articles
            else not article or article.parent.article not in articles_with_body
        )

    return [block for block in blocks if is_primary(block.element.article)]
