"""Extracts the text lines of an HTML page, removing boilerplate based on its markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

from examlake.shipping import register_module_by_value

register_module_by_value(__name__)

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|iframe|noscript)(?=[\s>])[^>]*+(?<!/)>?"
    r"(?P<content>.*?)(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|<[!?/][^>]*>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python rejects integer strings with thousands of digits. Eight digits already exceed the Unicode range.
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")

_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "article blockquote caption dd dt figcaption li p pre td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    "address aside body br center details dialog div dl fieldset figure footer form header hgroup hr html "
    "main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header label menu nav select svg template video".split()
)
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply search share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# Classes with these prefixes are modifiers (e.g. "has-sidebar") and do not identify the element's role.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
_BODY, _MAIN, _ARTICLE = range(3)


class Line(NamedTuple):
    text: str
    # Whether the line is marked up as a plain paragraph, heading or table cell within the article.
    is_prose: bool


@dataclass(slots=True)
class _Element:
    tag: str = ""
    region: int = _BODY
    in_link: bool = False
    is_prose: bool = False
    # The nearest enclosing boilerplate element, which may be this element itself.
    furniture: "_Element | None" = None
    parent: "_Element | None" = None
    is_header: bool = False
    has_headline: bool = False
    n_chars: int = 0
    first_block: int = 0


def parse_page(html: str) -> tuple[str, list[Line]]:
    """Return the page title and one line per text block, tolerating malformed HTML.

    Text comes from the article region if there is one, otherwise from the main region. The fallback is the
    smallest element containing a headline, other blocks and most of the text. Hidden elements, boilerplate
    (menus, ads, comments, etc.) and non-prose lines that consist mostly of links are dropped.
    """
    parser, title, offset = _PageParser(), "", 0
    for match in _MARKUP.finditer(html):
        if match.start() > offset:
            parser.add_text(html[offset : match.start()])
        offset = match.end()
        raw_text_tag, content, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        elif raw_text_tag and not title and raw_text_tag.lower() == "title":
            title = content
    parser.add_text(html[offset:])
    return title, parser.lines()


class _PageParser:
    def __init__(self):
        self._root = self._top = _Element()
        self._n_open = Counter()
        self._blocks: list[list[tuple[_Element, str]]] = [[]]
        # Block index range of each element that contains a headline, innermost first.
        self._headed: list[range] = []

    def add_text(self, text: str) -> None:
        self._top.n_chars += len(text.strip())
        if self._blocks[-1] or text.strip():
            self._blocks[-1].append((self._top, text))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if tag != "br" and self._n_open["p"]:
                self.close("p")
            while self._top.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        if (
            tag not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            self._top = _create_child_element(self._top, tag, attributes)
            self._top.first_block = len(self._blocks) - 1
            self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._n_open[tag]:
            while self._pop() != tag:
                pass

    def lines(self) -> list[Line]:
        self._end_block()
        while self._top is not self._root:
            self._pop()
        body, main, article = lines_by_region = {}, {}, {}
        for index, block in enumerate(self._blocks):
            fragments = [
                (element, text) for element, text in block if self._is_content(element)
            ]
            text = " ".join(
                "".join(_decode_entities(text) for _, text in fragments).split()
            )
            if text:
                first_element = fragments[0][0]
                n_link_chars = sum(
                    len(text.strip()) for element, text in fragments if element.in_link
                )
                if first_element.is_prose or 2 * n_link_chars <= len(text):
                    lines_by_region[first_element.region][index] = Line(
                        text, first_element.is_prose
                    )
        return list((article or main or self._under_headline(body)).values())

    def _under_headline(self, lines: dict[int, Line]) -> dict[int, Line]:
        lengths = (
            len(lines[index].text) if index in lines else 0
            for index in range(len(self._blocks))
        )
        offsets = list(accumulate(lengths, initial=0))
        for block_range in self._headed:
            if (
                len(block_range) > 2
                and 2 * (offsets[block_range.stop] - offsets[block_range.start])
                > offsets[-1]
            ):
                return {
                    index: line for index, line in lines.items() if index in block_range
                }
        return lines

    def _is_content(self, element: _Element) -> bool:
        """Return whether the element is content rather than boilerplate.

        Boilerplate that contains the headline counts as content if it is an article or wraps most of the page.
        """
        boilerplate = element.furniture
        if boilerplate and boilerplate.has_headline:
            return (
                boilerplate.tag == "article"
                or 2 * boilerplate.n_chars > self._root.n_chars
            )
        return not boilerplate

    def _end_block(self) -> None:
        if self._blocks[-1]:
            self._blocks.append([])

    def _pop(self) -> str:
        closed, self._top = self._top, self._top.parent
        self._top.n_chars += closed.n_chars
        self._top.has_headline |= closed.has_headline
        self._n_open[closed.tag] -= 1
        if closed.has_headline and closed.tag in _BLOCK_TAGS:
            self._headed.append(range(closed.first_block, len(self._blocks) - 1))
        return closed.tag


def _create_child_element(parent: _Element, tag: str, attributes: str) -> _Element:
    attrs, keywords = _parse_attributes(attributes) if attributes else ({}, frozenset())
    element = _Element(
        tag, parent.region, parent.in_link, parent.is_prose, parent.furniture, parent
    )
    if tag == "article" or attrs.get("role") == "article":
        element.region = _ARTICLE
    elif tag == "main" or attrs.get("role") == "main":
        element.region = max(parent.region, _MAIN)
    element.in_link |= tag == "a" and "href" in attrs
    element.has_headline = tag in ("h1", "main")
    element.is_header = tag == "header" or "header" in keywords
    if tag in _BLOCK_TAGS:
        element.is_prose = (
            element.region == _ARTICLE
            and tag in _PROSE_TAGS
            and (not keywords or tag in _HEADING_TAGS)
        )

    boilerplate = parent.furniture
    if "hidden" in attrs or ("style" in attrs and _HIDDEN_STYLE.search(attrs["style"])):
        element.furniture = _Element()
    elif (
        tag in _HEADING_TAGS
        and boilerplate
        and boilerplate.is_header
        and boilerplate.region == _ARTICLE
    ):
        element.furniture = boilerplate.parent.furniture
    elif tag in _BOILERPLATE_TAGS or (
        keywords & _BOILERPLATE_KEYWORDS and tag not in ("html", "body", "main", "h1")
    ):
        element.furniture = element
    return element


def _parse_attributes(attributes: str) -> tuple[dict[str, str], set[str]]:
    """Return the attribute values by name, and the keywords found in the class, id and role."""
    attrs = {
        name: a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes.lower())
    }
    names = [
        name
        for key in ("class", "id", "role")
        if key in attrs
        for name in attrs[key].split()
    ]
    semantic_names = (name for name in names if not name.startswith(_MODIFIER_PREFIXES))
    return attrs, {
        word for name in semantic_names for word in re.findall("[a-z]+", name)
    }


def _decode_entities(text: str) -> str:
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text) if "&#" in text else text)
