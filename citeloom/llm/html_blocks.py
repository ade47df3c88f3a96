"""Split HTML into visible text blocks with a single-pass, linear-time parser that tolerates malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML element categories: block-level, void (no end tag), raw text (content is not markup),
# implicitly closed by a sibling, and boilerplate or non-text.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)

# Words in a class, id or ARIA role that indicate boilerplate, and full names that indicate the article.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment commentlist comments
    complementary consent contentinfo cookie cookies copyright dialog footer gdpr header login masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply search share sidebar signup social
    sponsor sponsored subscribe toolbar""".split()
)
ARTICLE_NAMES = frozenset(
    "article article-body article-content articlebody entry-content post post-body post-content story".split()
)

# Page regions, in increasing order of confidence that an element is part of the main text.
ELSEWHERE, IN_MAIN, IN_ARTICLE = range(3)

# Read modes for an element: all text, only the headline (as in an article's own header), or nothing.
READ, HEADLINE_ONLY, SKIPPED = range(3)

# An element with fewer characters than this is not considered an article wrapper.
MIN_WRAPPED_LENGTH = 200

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+")
_MODIFIER_PREFIX = re.compile(r"(?:has|with|no|tag|category)[-_A-Z]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_DECIMAL_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(frozen=True)
class Block:
    """Text from one block-level element, with the element's ``tag`` and the offset of its ``parent`` in the HTML."""

    text: str
    link_density: float
    tag: str
    region: int
    parent: int


class _Element(NamedTuple):
    """An open element and its inherited state. Elements are identified by their offset in the HTML."""

    tag: str = ""
    block_tag: str = ""
    block: int = -1
    parent: int = -1
    region: int = ELSEWHERE
    in_link: bool = False
    reading: int = READ


def extract_text_blocks(html: str) -> list[Block]:
    """Return text blocks outside scripts, menus and other boilerplate, decoding entities and collapsing whitespace.

    A single ``<br>`` becomes a space and two in a row end a block. Missing and unmatched end tags are tolerated.
    A form, or an element with a name such as "sidebar-layout", may wrap the article. If no headline or article/main
    region remains, the page is reparsed, exempting elements that contain a headline and most of the page's text.
    """
    page = _parse_page(html, wrappers=())
    if (
        not any(block.tag == "h1" or block.region != ELSEWHERE for block in page.blocks)
        and page.wrappers()
    ):
        page = _parse_page(html, page.wrappers())
    return page.blocks


def _parse_page(html: str, wrappers: Container[int]) -> _PageState:
    page, offset = _PageState(wrappers), 0
    while markup := _MARKUP.search(html, offset):
        page.add_text(html[offset : markup.start()])
        offset = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            page.end(tag)
        elif tag not in RAW_TAGS:
            page.start(tag, attributes, offset)
        elif not attributes.endswith("/"):
            offset = _RAW_END_PATTERNS[tag].search(html, offset).start()
    page.add_text(html[offset:])
    page.finish()
    return page


class _PageState:
    """Tracks open elements and the current block. Elements at the offsets in ``wrappers`` are not boilerplate."""

    def __init__(self, wrappers: Container[int]):
        self.blocks: list[Block] = []
        self._wrappers = wrappers
        self._stack = [_Element()]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._after_break = False
        self._length = 0
        self._last_headline = -1
        # Open wrapper candidates: stack depth -> (offset, length of the preceding text).
        self._doubtful: dict[int, tuple[int, int]] = {}
        self._wrapped_lengths: dict[int, int] = {}

    def wrappers(self) -> set[int]:
        """Return offsets of forms and boilerplate-named elements containing a headline and most non-link text."""
        min_length = max(MIN_WRAPPED_LENGTH, self._length / 2)
        return {
            offset
            for offset, length in self._wrapped_lengths.items()
            if length > min_length
        }

    def add_text(self, raw_text: str) -> None:
        if not raw_text:
            return
        element = self._stack[-1]
        if not element.in_link:
            self._length += len(raw_text.strip())
        if element.reading != READ:
            return
        # Truncate to eight digits: that is already outside Unicode, and int() rejects thousands of digits.
        text = unescape(_DECIMAL_CHAR_REF.sub(r"&#\1", raw_text))
        self._pieces.append(text)
        self._after_break = self._after_break and text.isspace()
        if element.in_link:
            self._linked += len(" ".join(text.split()))

    def start(self, tag: str, attributes: str, offset: int) -> None:
        if tag == "br":
            return self._line_break()
        if tag == "a":
            self.end("a")
        if tag in BLOCK_TAGS:
            self.end("p")
            if tag in IMPLICITLY_CLOSED_BY.get(self._stack[-1].block_tag, ()):
                self.end(self._stack[-1].block_tag)
        if tag in VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        parent = self._stack[-1]
        region, is_link, is_hidden, boilerplate_words = _classify_start_tag(
            tag, attributes
        )
        block_context = (
            (tag, offset, parent.block)
            if tag in BLOCK_TAGS
            else (parent.block_tag, parent.block, parent.parent)
        )
        region = max(region, parent.region) if tag in BLOCK_TAGS else parent.region
        if tag == "h1":
            self._last_headline = offset
        read_mode = (
            SKIPPED
            if is_hidden
            else self._own_reading(tag, boilerplate_words, region, offset)
        )
        # ``main`` does not inherit its parent's read mode because a form may wrap it.
        if tag != "main" and (tag, parent.reading) != ("h1", HEADLINE_ONLY):
            read_mode = max(read_mode, parent.reading)
        self._stack.append(
            _Element(tag, *block_context, region, is_link or parent.in_link, read_mode)
        )
        self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag = self._close_innermost()

    def finish(self) -> None:
        self.end_block()
        while self._doubtful:
            self._close_innermost()

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._stack[-1]
            self.blocks.append(
                Block(
                    text,
                    self._linked / len(text),
                    element.block_tag,
                    element.region,
                    element.parent,
                )
            )
        self._pieces, self._linked, self._after_break = [], 0, False

    def _own_reading(
        self, tag: str, boilerplate_words: frozenset[str], region: int, offset: int
    ) -> int:
        markers = (
            boilerplate_words | {tag} if tag in BOILERPLATE_TAGS else boilerplate_words
        )
        if not markers or offset in self._wrappers:
            return READ
        if tag == "form" or tag not in BOILERPLATE_TAGS:
            self._doubtful[len(self._stack)] = (offset, self._length)
        if (markers, region) == ({"header"}, IN_ARTICLE):
            return READ if tag in HEADINGS else HEADLINE_ONLY
        return SKIPPED

    def _close_innermost(self) -> str:
        if self._stack[-1].tag in BLOCK_TAGS:
            self.end_block()
        closed_tag = self._stack.pop().tag
        self._open[closed_tag] -= 1
        if len(self._stack) in self._doubtful:
            offset, length_before = self._doubtful.pop(len(self._stack))
            if self._last_headline > offset:
                self._wrapped_lengths[offset] = self._length - length_before
        return closed_tag

    def _line_break(self) -> None:
        if self._after_break:
            self.end_block()
        elif self._stack[-1].reading == READ:
            self.add_text(" ")
            self._after_break = True


def _classify_start_tag(
    tag: str, attributes: str
) -> tuple[int, bool, bool, frozenset[str]]:
    """Return ``(region, is_link, is_hidden, boilerplate_words)`` for a start tag."""
    region = {"article": IN_ARTICLE, "main": IN_MAIN}.get(tag, ELSEWHERE)
    if not attributes or tag in ("html", "body"):
        return region, False, False, frozenset()
    attr_values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        attr_values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    lower_names = names.lower().split()
    if not ARTICLE_NAMES.isdisjoint(lower_names):
        region = IN_ARTICLE
    elif "main" in lower_names:
        region = max(region, IN_MAIN)
    # Names such as "has-sidebar" or "tag-cookies" describe the content and do not indicate boilerplate.
    relevant_names = (
        ""
        if tag == "main"
        else " ".join(
            name for name in names.split() if not _MODIFIER_PREFIX.match(name)
        )
    )
    # Tokenize the original and lowercased names so that both "adSlot" and "sideBar" match a boilerplate word.
    words = map(
        str.lower, _NAME_PARTS.findall(f"{relevant_names} {relevant_names.lower()}")
    )
    is_hidden = "hidden" in attr_values or bool(
        _HIDDEN_STYLE.search(attr_values.get("style", ""))
    )
    return (
        region,
        tag == "a" and "href" in attr_values,
        is_hidden,
        BOILERPLATE_WORDS.intersection(words),
    )
