"""Strip HTML markup and boilerplate, producing text lines with blank lines that reflect the layout.

Pages are often minified, so source line breaks are ignored. Each block of text becomes one line,
and layout containers are separated by blank lines, with more for containers that have more lines.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Elements whose content is not page text.
UNRENDERED_TAGS = frozenset(
    "script style title textarea noscript iframe template svg".split()
)
# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Layout containers, followed by all elements that start a new line.
CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        """address blockquote br caption dd details dialog dl dt fieldset figcaption figure hr html li
    menu ol p pre summary table th tr ul""".split()
    )
)
# Tags, and keywords in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert aside banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright crumbs
    dialog disclaimer discussion foot footer gdpr header login masthead menu modal nav navbar
    navigation newsletter notice overlay pager pagination popup promo recommended related replies
    reply responses share sharing side sidebar signup social sponsor sponsored subscribe toolbar
    topbar trending widget widgets""".split()
)
# Keywords that identify a header as part of the article.
ARTICLE_KEYWORDS = frozenset("article entry post story".split())

_TAG_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(?P<closing>/)?(?P<name>[a-zA-Z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in UNRENDERED_TAGS
}
_OVERLONG_CHARREF_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"th": ("td", "th"), "tr": ("td", "th", "tr")}


class Line(NamedTuple):
    """A line of text. `tag` is its block's tag; `in_content` is true inside an article or main element."""

    text: str = ""
    tag: str = ""
    link_share: float = 0
    in_content: bool = False


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    block: "_Element | None" = None
    marks: frozenset[str] = frozenset()
    is_hidden: bool = False
    in_link: bool = False
    in_content: bool = False
    holds_headline: bool = False
    is_dropped: bool = False
    prose: int = 0
    lines: int = 0


def extract_page_lines(page: str, max_blank_lines: int) -> Iterator[Line]:
    """Yield a page's lines in order, with up to `max_blank_lines` blanks at each container boundary."""
    elements, events = _PageParser().read(page)
    _drop_boilerplate(elements, events)
    fragments: list[tuple[_Element, str]] = []
    for element, text in events:
        if text is not None:
            if not element.is_dropped:
                fragments.append((element, text))
            continue
        if line := " ".join("".join(text for _, text in fragments).split()):
            link_chars = sum(
                len(text.strip()) for parent, text in fragments if parent.in_link
            )
            yield Line(
                line,
                fragments[0][0].block.tag,
                link_chars / len(line),
                fragments[0][0].in_content,
            )
        fragments = []
        is_content_section = element.tag == "section" and element.parent.in_content
        if element.tag in CONTAINER_TAGS and not (
            is_content_section or element.is_dropped
        ):
            yield from [Line()] * min(element.lines - 1, max_blank_lines)


class _PageParser:
    """Lenient, linear-time HTML parser. Emits (element, text) events, with None text at block boundaries."""

    def __init__(self):
        root = _Element("")
        root.block = root
        self._current = root
        self._elements = [root]
        self._open: dict[str, list[_Element]] = defaultdict(list)
        self._flow: list[tuple[_Element, str | None]] = []

    def read(
        self, page: str
    ) -> tuple[list[_Element], list[tuple[_Element, str | None]]]:
        position = 0
        while tag_match := _TAG_PATTERN.search(page, position):
            self._text(page[position : tag_match.start()])
            position = tag_match.end()
            name = (tag_match["name"] or "").lower()
            if tag_match["closing"]:
                self._end(name)
            elif name in UNRENDERED_TAGS:
                if not tag_match["attributes"].endswith("/"):
                    position = _END_TAG_PATTERNS[name].search(page, position).start()
            elif name:
                self._start(name, tag_match["attributes"])
        self._text(page[position:])
        self._flow.append((self._elements[0], None))
        return self._elements, self._flow

    def _text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text))
        if text:
            self._flow.append((self._current, text))

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS and tag != "br":
            while self._current.block.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close(self._current.block)
        parent = self._current
        element = _Element(
            tag, parent, parent.block, *_parse_element_hints(tag, raw_attributes)
        )
        element.in_link = parent.in_link or "link" in element.marks
        element.in_content = parent.in_content or not element.marks.isdisjoint(
            ("article", "main")
        )
        if tag in BLOCK_TAGS:
            element.block = element
            self._flow.append((element, None))
        self._elements.append(element)
        if tag not in VOID_TAGS:
            self._open[tag].append(element)
            self._current = element

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag. An inline end tag cannot close a block."""
        if self._open[tag] and (
            tag in BLOCK_TAGS or self._open[tag][-1].block is self._current.block
        ):
            self._close(self._open[tag][-1])
        elif tag in ("p", "br"):
            self._start("br", "")

    def _close(self, element: _Element) -> None:
        while self._current is not element.parent:
            if self._current.tag in BLOCK_TAGS:
                self._flow.append((self._current, None))
            self._open[self._current.tag].pop()
            self._current = self._current.parent


def _parse_element_hints(tag: str, raw_attributes: str) -> tuple[frozenset[str], bool]:
    """Return the semantic hints from an element's tag and attributes, and whether it is hidden."""
    if not raw_attributes:
        return frozenset([tag]), False
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    # Ignore heading ids: they are generated from the heading text and do not indicate a role.
    hint_attributes = (
        ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
    )
    hint_text = " ".join(attributes.get(name, "") for name in hint_attributes)
    tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(hint_text)}
    hints = (
        {tag}
        if tag in ("html", "body", "main")
        else {tag} | tokens & BOILERPLATE_KEYWORDS
    )
    if tokens & ARTICLE_KEYWORDS:
        hints.discard("header")
    if attributes.get("role") in ("article", "main"):
        hints.add(attributes["role"])
    if tag == "a" and "href" in attributes:
        hints.add("link")
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    return frozenset(hints), bool(is_hidden)


def _drop_boilerplate(
    elements: list[_Element], events: list[tuple[_Element, str | None]]
) -> None:
    """Mark hidden and boilerplate elements as dropped. Page wrappers and article headers are not boilerplate."""
    _compute_text_stats(elements, events)
    for element in elements[1:]:
        boilerplate_hints = (
            element.marks & BOILERPLATE_TAGS | element.marks & BOILERPLATE_KEYWORDS
        )
        is_article_header = (
            boilerplate_hints == {"header"}
            and element.in_content
            and element.holds_headline
        )
        can_be_wrapper = element.tag == "form" or element.tag not in BOILERPLATE_TAGS
        is_page_wrapper = (
            can_be_wrapper
            and element.holds_headline
            and element.prose > elements[0].prose / 2
        )
        is_boilerplate = bool(boilerplate_hints) and not (
            is_article_header or is_page_wrapper
        )
        element.is_dropped = (
            element.parent.is_dropped or element.is_hidden or is_boilerplate
        )
    _compute_text_stats(elements, events)


def _compute_text_stats(
    elements: list[_Element], events: list[tuple[_Element, str | None]]
) -> None:
    """Compute each subtree's non-link text length, line count and headline flag, ignoring dropped elements."""
    for element in elements:
        element.prose = element.lines = 0
        element.holds_headline = (
            element.tag in ("h1", "main") and not element.is_dropped
        )
    for element, text in events:
        if text and not (element.is_dropped or text.isspace()):
            element.prose += 0 if element.in_link else len(text)
            element.block.lines = 1
    for element in reversed(elements[1:]):
        element.parent.prose += element.prose
        element.parent.lines += element.lines
        element.parent.holds_headline |= element.holds_headline
