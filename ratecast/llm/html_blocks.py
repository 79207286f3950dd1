"""Parse an HTML page into text blocks, each linked to its block-level ancestors."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Void elements (no end tag), block-level elements, and elements whose content is not rendered as page text.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCKS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th
    thead tr ul""".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea
    title video""".split()
)
# Maps a start tag to the open elements it implicitly closes and the ancestors that limit its scope.
_IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Tags, ARIA roles and class/id tokens that identify boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split()
)
_DISCUSSION_WORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply respond".split()
)
_BOILERPLATE_WORDS = _DISCUSSION_WORDS | frozenset(
    """ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies
    copyright disclaimer foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related share sharing side sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
# A class such as "content-sidebar-wrap" may indicate a wrapper around both boilerplate and the main content.
_WRAPPER_WORDS = frozenset("container content layout main page wrap wrapper".split())
# A class such as "has-sidebar" or "tag-cookies" describes the content and does not indicate boilerplate.
_QUALIFIERS = frozenset("has no with without category tag".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. Elements with the same ``path`` have the same tags and classes from the root down.

    - ``box_no``: disambiguates paths under layout containers with no class or id, which would otherwise be identical.
    - ``article``: the nearest enclosing ``<article>``, which may be the element itself.
    - ``landmark``: whether the element is, or is inside, an ``article`` or ``main`` landmark.
    - ``furniture``: whether its tag or ARIA role marks it as boilerplate.
    - ``suspect``: whether it is possible boilerplate, either as a form or based on its class or id.
    - ``may_frame``: whether a suspect element may wrap the whole page, as a form or based on a wrapper class or id.
    """

    tag: str
    parent: Element | None
    path: int
    depth: int
    box_no: int = 0
    article: Element | None = None
    landmark: bool = False
    furniture: bool = False
    suspect: bool = False
    may_frame: bool = False


class Block(NamedTuple):
    element: Element
    text: str
    link_chars: int

    @property
    def own_chars(self) -> int:
        return len(self.text) - self.link_chars

    @property
    def is_heading(self) -> bool:
        return self.element.tag in HEADINGS

    @property
    def is_headline(self) -> bool:
        """Whether this is an ``h1`` with non-link text. A link-only ``h1`` is a site logo or a teaser."""
        return self.element.tag == "h1" and self.own_chars > 0


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return block-level elements (parents first) and non-empty blocks in document order. Tolerates malformed HTML."""
    parser = _BlockParser()
    # Browsers treat "<![" as the start of a comment, whereas HTMLParser requires a known keyword after it.
    parser.feed(html.removeprefix("\ufeff").replace("<![", "<! ["))
    # Browsers also drop an unterminated tag or comment. HTMLParser would emit it as text, in quadratic time.
    if not _MARKUP_START.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


def with_descendants(elements: list[Element], roots: Iterable[Element]) -> set[Element]:
    """Return ``roots`` and all their descendants."""
    result = set(roots)
    for element in elements:
        if element.parent in result:
            result.add(element)
    return result


def with_ancestors(leaves: Iterable[Element]) -> set[Element]:
    """Return ``leaves`` and all their ancestors."""
    result = set()
    for element in leaves:
        while element and element not in result:
            result.add(element)
            element = element.parent
    return result


class _OpenTag(NamedTuple):
    tag: str
    element: Element
    unseen: bool
    linked: bool


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("", None, 0, 0)]
        self.blocks: list[Block] = []
        self._paths: dict[tuple, int] = {}
        self._open = [_OpenTag("", self.elements[0], False, False)]
        self._depths: dict[str, list[int]] = {}
        self._pieces: list[str] = []
        self._link_chars = 0
        self._has_own_words = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCKS and not self._inside(_INVISIBLE_TAGS):
            self.end_block()
            self._close_from(self._inside(["p"]))
            if tag in _IMPLIED_ENDS:
                close_depth, scope_depth = map(self._inside, _IMPLIED_ENDS[tag])
                self._close_from(close_depth if close_depth > scope_depth else 0)
        if tag in _VOID:
            self.handle_data(" " if tag == "br" else "")
            return
        attributes = {name: value or "" for name, value in attrs}
        if tag in HEADINGS:
            # A heading's id is a slug of its text, such as "related-work", so it is not a boilerplate signal.
            attributes.pop("id", None)
        _, element, is_hidden, in_link = self._open[-1]
        is_hidden = (
            is_hidden
            or tag in _INVISIBLE_TAGS
            or bool(attrs)
            and _is_hidden(attributes)
        )
        if tag in _BLOCKS:
            element = self._new_element(tag, attributes, element)
        elif attrs and tag != "a":
            is_hidden = (
                is_hidden
                or _has_boilerplate_name(attributes)
                and not self._inside(["pre", "code"])
            )
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(
            _OpenTag(
                tag, element, is_hidden, in_link or tag == "a" and "href" in attributes
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if depth := self._inside([tag]):
            self._close_from(depth)
        elif tag == "p" and not self._open[-1].unseen:
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            if self._open[-1].linked:
                self._link_chars += len(data.strip())
            elif not self._has_own_words:
                self._has_own_words = any(map(str.isalnum, data))

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            # In a link-only block such as a menu, count separators (spaces, pipes) as link text.
            link_chars = (
                len(text)
                if self._link_chars and not self._has_own_words
                else self._link_chars
            )
            self.blocks.append(
                Block(self._open[-1].element, text, min(link_chars, len(text)))
            )
        self._pieces, self._link_chars, self._has_own_words = [], 0, False

    def _inside(self, tags) -> int:
        """Return the depth of the innermost open element matching one of ``tags``, or 0 if there is none."""
        return max(
            (self._depths[tag][-1] for tag in self._depths.keys() & tags), default=0
        )

    def _close_from(self, depth: int) -> None:
        if depth and self._open[depth - 1].element is not self._open[-1].element:
            self.end_block()
        while depth and len(self._open) > depth:
            tag = self._open.pop().tag
            self._depths[tag].pop()
            if not self._depths[tag]:
                del self._depths[tag]

    def _new_element(
        self, tag: str, attributes: dict[str, str], parent: Element
    ) -> Element:
        name_tokens = _NAME_WORD.findall(
            attributes.get("class") or attributes.get("id", "")
        )
        path_key = (parent.path, parent.box_no, tag, *name_tokens)
        element = Element(
            tag,
            parent,
            self._paths.setdefault(path_key, len(self._paths) + 1),
            parent.depth + 1,
        )
        element.box_no = (
            len(self.elements) if tag in ("div", "td") and not name_tokens else 0
        )
        element.article = element if tag == "article" else parent.article
        element.landmark = (
            parent.landmark
            or tag in ("article", "main")
            or attributes.get("role") == "main"
        )
        element.furniture = (
            tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES
        )
        element.suspect = (
            tag == "form"
            or tag not in ("html", "body", "main")
            and _has_boilerplate_name(attributes)
        )
        element.may_frame = element.suspect and _is_wrapper_candidate(tag, attributes)
        self.elements.append(element)
        return element


def _is_hidden(attributes: dict[str, str]) -> bool:
    style_match = _HIDDEN_STYLE.search(attributes.get("style", ""))
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(style_match)
    )


def _tokenize_class_and_id(attributes: dict[str, str]) -> list[set[str]]:
    """Return a set of lowercase tokens for each class name and for the id."""
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    return [{token.lower() for token in _NAME_WORD.findall(name)} for name in names]


def _has_boilerplate_name(attributes: dict[str, str]) -> bool:
    return any(
        tokens & _BOILERPLATE_WORDS and not tokens & _QUALIFIERS
        for tokens in _tokenize_class_and_id(attributes)
    )


def _is_wrapper_candidate(tag: str, attributes: dict[str, str]) -> bool:
    tokens = set().union(*_tokenize_class_and_id(attributes))
    return (
        tag == "form" or bool(tokens & _WRAPPER_WORDS)
    ) and not tokens & _DISCUSSION_WORDS
