"""Parse HTML into lines of text annotated with their position in the page layout."""

import re
import zlib
from collections import defaultdict
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np

# Per line: a hash of its element and class path; the ids of its box (the nearest container element), that box's
# parent and the enclosing main content element (0 if absent); and the flags below.
LAYOUT = np.dtype(
    [
        ("path", "<u4"),
        ("box", "<u4"),
        ("parent", "<u4"),
        ("main", "<u4"),
        ("flags", "u1"),
    ]
)

BOILERPLATE = 1  # in a menu, advert or similar
LINKS = 2  # mostly link text
HEADLINE = 4  # in an h1 heading
ARTICLE = 8  # in an article element
WRAPPED = 16  # in an article element nested inside boilerplate
CLASSED = 32  # in an element with its own class within its box

# Element categories, based on the HTML standard.
_CONTAINER_ELEMENTS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section".split()
)
_TEXT_BLOCK_ELEMENTS = frozenset(
    """address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li ol p pre summary
    table tbody td tfoot th thead tr ul""".split()
)
_BLOCK_ELEMENTS = _CONTAINER_ELEMENTS | _TEXT_BLOCK_ELEMENTS | {"br", "hr"}
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_ELEMENTS = frozenset(
    "audio button canvas object select svg template video".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open blocks it implicitly closes. Any block also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(_HEADINGS, _HEADINGS),
}
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in ("iframe", "noscript", "script", "style", "textarea", "title")
}

# Elements, and keywords in roles, classes and ids, that indicate boilerplate.
_BOILERPLATE_ELEMENTS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer gdpr login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply respond share sidebar signup social
    sponsor sponsored subscribe toolbar topbar trending widget""".split()
)
# Elements that sites use to wrap whole pages, with names such as "sidebar-right".
_WRAPPER_ELEMENTS = frozenset("div form section".split())
# A class starting with one of these words describes an element's contents or topic rather than its role.
_MODIFIERS = frozenset("category has no tag with without".split())

_TAG = re.compile(
    r"""<(?:
        (/?) ([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
      | !-- (?:-?> | .*?(?:--!?>|\Z))
      | [!?/] [^>]*+ >?
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")


class PageLines(NamedTuple):
    """A page's ``title``, the ``texts`` of its blocks in order, and their ``layout``."""

    title: str
    texts: list[str]
    layout: np.ndarray


class _Element(NamedTuple):
    """An open element on the parser stack.

    ``block`` is the nearest block's tag name. ``suspect`` is the box id of a wrapper that may be misclassified as
    boilerplate.
    """

    name: str = ""
    block: str = ""
    path: int = 0
    box: int = 0
    parent: int = 0
    main: int = 0
    flags: int = 0
    suspect: int = 0
    unseen: bool = False


class _TagInfo(NamedTuple):
    """The classification of a start tag.

    ``label`` is its path component, and ``content`` is "article", "main" or None. ``furniture`` marks boilerplate,
    and ``unseen`` marks hidden or non-text elements.
    """

    label: str
    content: str | None
    furniture: bool
    unseen: bool


def split_lines(html: str) -> PageLines:
    """Extract the text of each non-empty block, decoding character references and collapsing whitespace.

    Scripts, styles, comments and hidden elements are skipped. Tags may be unclosed, unmatched or arbitrarily nested.
    """
    parser, position = _PageParser(), 0
    while tag := _TAG.search(html, position):
        if tag.start() > position:
            parser.add_text(html[position : tag.start()])
        position = tag.end()
        closing, name, attributes = tag.groups()
        if not name:
            continue
        name = name.lower()
        if name in _BLOCK_ELEMENTS:
            parser.end_line()
        if closing:
            parser.close(name)
        elif name in _RAW_TEXT_END and not attributes.endswith("/"):
            end_tag = _RAW_TEXT_END[name].search(html, position)
            if name == "title" and not parser.title:
                parser.title = html[position : end_tag.start()].strip()
            position = end_tag.end()
        elif name not in _VOID_ELEMENTS and (
            name in _BLOCK_ELEMENTS or name == "a" or not attributes.endswith("/")
        ):
            parser.open(name, attributes)
    parser.add_text(html[position:])
    parser.end_line()
    return parser.lines()


class _PageParser:
    """Parser state: the stack of open elements, the current line buffer and the completed lines."""

    def __init__(self):
        self.title = ""
        self._texts = []
        self._layout = []
        self._suspects = []
        self._stack = [_Element()]
        self._open = defaultdict(int)
        self._boxes = 0
        self._main_with_prose = 0
        self._parts = []
        self._owner = None
        self._link_chars = 0

    def open(self, name: str, attributes: str) -> None:
        self._close_implied(name)
        _, block, path, box, parent, main, flags, wrapper_id, is_hidden = self._stack[
            -1
        ]
        is_plain_link = (
            name == "a" and "class" not in attributes and "hidden" not in attributes
        )
        tag_info = _classify_start_tag(name, "" if is_plain_link else attributes)
        if name in _BLOCK_ELEMENTS:
            block = name
            path = zlib.crc32(tag_info.label.encode(), path)
            if name in _CONTAINER_ELEMENTS or (name == "td" and not main):
                self._boxes += 1
                box, parent, flags = self._boxes, box, flags & ~CLASSED
            elif tag_info.label != name:
                flags |= CLASSED
        is_syntax_highlighting = name not in _BLOCK_ELEMENTS and (
            self._open["pre"] or self._open["code"]
        )
        is_reply = (
            tag_info.content == "article"
            and flags & ARTICLE
            and main == self._main_with_prose
        )
        if (
            (tag_info.furniture and not is_syntax_highlighting)
            or is_reply
            or (name == "header" and not main)
        ):
            flags, wrapper_id = flags | BOILERPLATE, (
                box
                if name in _WRAPPER_ELEMENTS and (wrapper_id or not flags & BOILERPLATE)
                else 0
            )
        if tag_info.content and not flags & ARTICLE:
            # Some sites wrap a whole page in a form or a misleading class, but none puts its main element in a menu.
            if tag_info.content == "article":
                flags |= ARTICLE | (WRAPPED if flags & BOILERPLATE else 0)
            main = max(box, 1)
            flags = flags & ~BOILERPLATE
            wrapper_id = 0
        flags |= (
            LINKS
            if name == "a" and "href" in attributes
            else HEADLINE if name == "h1" else 0
        )
        self._stack.append(
            _Element(
                name,
                block,
                path,
                box,
                parent,
                main,
                flags,
                wrapper_id,
                is_hidden or tag_info.unseen,
            )
        )
        self._open[name] += 1

    def _close_implied(self, start_tag: str) -> None:
        if start_tag == "a":
            self.close("a")
        elif start_tag in _BLOCK_ELEMENTS and not (
            self._stack[-1].unseen
            and any(self._open[name] for name in _NON_TEXT_ELEMENTS)
        ):
            self.close("p")
            while (block := self._stack[-1].block) in _IMPLIED_END_TAGS.get(
                start_tag, ()
            ):
                self.close(block)

    def close(self, name: str) -> None:
        if name in _HEADINGS and self._stack[-1].block in _HEADINGS:
            name = self._stack[-1].block
        closed_tag = None
        while self._open[name] and closed_tag != name:
            closed_tag = self._stack.pop().name
            self._open[closed_tag] -= 1

    def add_text(self, raw_text: str) -> None:
        """Append visible text to the current line.

        A line is attributed to the element containing its first text, but is boilerplate only if all of its text is.
        """
        element = self._stack[-1]
        if not element.unseen:
            text = _decode_char_references(raw_text)
            self._parts.append(text)
            if element.flags & LINKS:
                self._link_chars += len(text.strip())
            if (
                not self._owner or self._owner.flags & ~element.flags & BOILERPLATE
            ) and text.strip():
                self._owner = element

    def end_line(self) -> None:
        if owner := self._owner:
            text = " ".join("".join(self._parts).split())
            flags = owner.flags & ~LINKS | (
                LINKS if 2 * self._link_chars > len(text) else 0
            )
            self._texts.append(text)
            self._layout.append(
                (owner.path, owner.box, owner.parent, owner.main, flags)
            )
            self._suspects.append(owner.suspect)
            if not flags & (BOILERPLATE | HEADLINE | LINKS):
                self._main_with_prose = owner.main
        self._parts, self._owner, self._link_chars = [], None, 0

    def lines(self) -> PageLines:
        layout = np.array(self._layout, LAYOUT)
        layout["flags"][self._misnamed(layout)] ^= BOILERPLATE
        return PageLines(self.title, self._texts, layout)

    def _misnamed(self, layout: np.ndarray) -> list[int]:
        """Return the line indices of a wrapper misclassified as boilerplate.

        Applies only to pages with no other headline or marked main content. The wrapper must contain a headline that
        makes up most of the title, and more prose than all non-boilerplate lines combined.
        """
        flags = layout["flags"]
        is_content = (flags & BOILERPLATE) == 0
        is_headline = (flags & HEADLINE) > 0
        if (is_content & (is_headline | (layout["main"] > 0))).any():
            return []
        title = " ".join(_decode_char_references(self.title).split())
        wrapper_ids = np.array(self._suspects, np.int64)
        for line_index in np.flatnonzero(is_headline & (wrapper_ids > 0)):
            if (
                2 * len(self._texts[line_index]) > len(title)
                and self._texts[line_index] in title
            ):
                wrapper_lines = np.flatnonzero(wrapper_ids == wrapper_ids[line_index])
                prose_lengths = np.fromiter(map(len, self._texts), np.int64) * (
                    (flags & (HEADLINE | LINKS)) == 0
                )
                return (
                    wrapper_lines.tolist()
                    if prose_lengths[wrapper_lines].sum()
                    > prose_lengths[is_content].sum()
                    else []
                )
        return []


def _decode_char_references(raw_text: str) -> str:
    """Decode HTML character references.

    Decimal references are truncated to eight significant digits, which is still outside the Unicode range, because
    Python refuses to parse integers with thousands of digits.
    """
    return (
        unescape(_LONG_REFERENCE.sub(r"&#\1", raw_text))
        if "&" in raw_text
        else raw_text
    )


@lru_cache(maxsize=4096)
def _classify_start_tag(name: str, attributes: str) -> _TagInfo:
    values = {
        key.lower(): "".join(value_groups)
        for key, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    # The id of a heading, or of an anchor inside it, is generated from its text and does not indicate its role.
    keys = (
        ("class", "id", "role")
        if name in _BLOCK_ELEMENTS - _HEADINGS
        else ("class", "role")
    )
    identifiers = " ".join(values.get(key, "") for key in keys).split()
    token_lists = (
        [word.lower() for word in _WORD.findall(identifier)]
        for identifier in identifiers
    )
    words = [
        word
        for tokens in token_lists
        if tokens and tokens[0] not in _MODIFIERS
        for word in tokens
    ]
    has_boilerplate_word = name not in (
        "html",
        "body",
    ) and not _BOILERPLATE_WORDS.isdisjoint(words)
    return _TagInfo(
        label=" ".join([name, *words]),
        content=next(
            (
                kind
                for kind in ("main", "article")
                if kind in (name, values.get("role"))
            ),
            None,
        ),
        furniture=name in _BOILERPLATE_ELEMENTS
        or (has_boilerplate_word and "main" not in (name, values.get("role"))),
        unseen=name in _NON_TEXT_ELEMENTS
        or "hidden" in values
        or bool(_HIDING_STYLE.search(values.get("style", ""))),
    )
