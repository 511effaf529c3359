"""Parse an HTML page into text blocks, each linked to its containing element."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

# HTML tags, grouped by their role in text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset(
    "p ul ol li dl dt dd blockquote pre figure figcaption hgroup details summary".split()
)
TABLE_TAGS = frozenset("table caption thead tbody tfoot tr td th".split())
_CONTAINER_TAGS = frozenset("div section article main center address".split())
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form fieldset dialog".split()
)
_BLOCK_TAGS = PROSE_TAGS | TABLE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
_IGNORED_TAGS = frozenset(
    "button select datalist svg canvas object audio video template".split()
)
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noframes noembed".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PAGE_TAGS = frozenset("html head body".split())

# Start tags that implicitly close an open element: (tags closed, ancestors that stop the search).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# ARIA roles and class/ID keywords that identify boilerplate around the main content.
_BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search form dialog alertdialog"
    " alert".split()
)
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar"
    " header masthead topbar footer foot copyright legal"
    " sidebar aside widget related recommended teaser share sharing social"
    " notice alert cookie cookies consent gdpr popup modal banner"
    " ad ads advert adverts advertisement advertising sponsor sponsored promo"
    " newsletter subscribe signup login"
    " comment comments commentlist reply replies respond".split()
)

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LAYOUT_NAME = re.compile(r"\b(?:has|with|no)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """An element that starts a block. ``path`` is the ID of its (tag, name) path from the root."""

    tag: str
    name: str = ""
    parent: "Element | None" = None
    path: int = 0
    is_furniture: bool = False
    is_hidden: bool = False
    in_article: bool = False
    in_main: bool = False


@dataclass(eq=False)
class Block:
    element: Element
    text: str
    link_length: int


@dataclass
class Page:
    """Elements and blocks in document order, so parents precede their children."""

    elements: list[Element] = field(default_factory=lambda: [Element("body")])
    blocks: list[Block] = field(default_factory=list)
    title: str = ""


def read_page(source: str) -> Page:
    """Parse a page into its visible text blocks in linear time, even if the HTML is malformed."""
    parser, pos = _BlockParser(), 0
    while markup := _MARKUP.search(source, pos):
        parser.add_text(source[pos : markup.start()])
        pos = markup.end()
        closing_slash, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            parser.end(tag)
        elif tag not in _RAW_TEXT_ENDS:
            parser.start(tag, attributes)
        elif not attributes.endswith("/"):
            start = pos
            pos = _RAW_TEXT_ENDS[tag].search(source, pos).start()
            if tag == "title" and not parser.page.title:
                parser.page.title = _normalize_whitespace(
                    _decode_entities(source[start:pos])
                )
    parser.add_text(source[pos:])
    parser.end_block()
    return parser.page


class _BlockParser:
    """Tracks the current block and a stack of open tags, each with the element owning its text."""

    def __init__(self) -> None:
        self.page = Page()
        self._open = [("body", self.page.elements[0])]
        self._depths = defaultdict(list)
        self._paths = {}
        self._pieces = []
        self._link_length = 0
        self._link_depth = 0

    def add_text(self, source: str) -> None:
        if source:
            self._pieces.append(_decode_entities(source))
            if self._link_depth:
                self._link_length += len(_normalize_whitespace(self._pieces[-1]))

    def start(self, tag: str, source: str) -> None:
        if tag in ("br", "hr"):
            self._pieces.append(" ")
        if tag in _VOID_TAGS or tag in _PAGE_TAGS:
            return
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
        elif source.endswith("/") and tag != "a":
            return
        attributes = _parse_attributes(source)
        element = self._element(tag, attributes)
        if tag in _BLOCK_TAGS or element.is_furniture or element.is_hidden:
            self.end_block()
            self.page.elements.append(element)
        else:
            element = element.parent
        if tag == "a" and "href" in attributes:
            self._link_depth = len(self._open)
        elif tag == "p":
            # Keep an unclosed link from making the rest of the page look like navigation.
            self._link_depth = 0
        self._depths[tag].append(len(self._open))
        self._open.append((tag, element))

    def end(self, tag: str) -> None:
        depth = self._innermost(*HEADINGS) if tag in HEADINGS else self._innermost(tag)
        if tag == "a":
            self._link_depth = 0
        if not depth:
            if tag in ("p", "br"):
                self._pieces.append(" ")
            return
        element = self._open[depth][1]
        # A misnested inline end tag does not close blocks opened after its start tag.
        if element.tag == tag or element is self._open[-1][1]:
            self._close(depth)

    def end_block(self) -> None:
        element = self._open[-1][1]
        if (
            text := _normalize_whitespace("".join(self._pieces))
        ) and not element.is_hidden:
            self.page.blocks.append(
                Block(element, text, min(self._link_length, len(text)))
            )
        self._pieces, self._link_length = [], 0

    def _element(self, tag: str, attributes: dict[str, str]) -> Element:
        parent = self._open[-1][1]
        role, classes, element_id = (
            attributes.get(key, "") for key in ("role", "class", "id")
        )
        name = "" if tag in PROSE_TAGS else classes or element_id.rstrip("0123456789")
        # Avoid false positives: heading IDs name their topic, and highlighted code has "comment" spans.
        check_names = (
            tag not in HEADINGS and tag not in ("a", "main") and parent.tag != "pre"
        )
        names = (
            _LAYOUT_NAME.sub("", f"{classes} {element_id}")
            if check_names and attributes
            else ""
        )
        return Element(
            tag,
            name,
            parent,
            self._paths.setdefault((parent.path, tag, name), len(self._paths) + 1),
            is_furniture=tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or any(
                word.lower() in _BOILERPLATE_WORDS for word in _NAME_WORD.findall(names)
            ),
            is_hidden=parent.is_hidden
            or tag in _IGNORED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", ""))),
            in_article=parent.in_article
            or "article" in (tag, role)
            or attributes.get("itemprop") == "articleBody",
            in_main=parent.in_main or "main" in (tag, role),
        )

    def _end_implied(self, tag: str) -> None:
        if depth := self._innermost("p"):
            self._close(depth)
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if tags_to_close and (
            depth := self._innermost(*tags_to_close)
        ) > self._innermost(*scope_tags):
            self._close(depth)

    def _innermost(self, *tags: str) -> int:
        """Return the stack depth of the innermost open tag in ``tags``, or 0 if none is open."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close(self, depth: int) -> None:
        if self._open[depth - 1][1] is not self._open[-1][1]:
            self.end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop()[0]].pop()
        if self._link_depth >= depth:
            self._link_depth = 0


def _parse_attributes(source: str) -> dict[str, str]:
    return {key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(source)}


def _decode_entities(source: str) -> str:
    try:
        return html.unescape(source)
    except ValueError:
        # Numeric references that exceed Python's integer digit limit are not valid code points.
        return html.unescape(re.sub(r"&#\d{100,};?", "�", source))


def _normalize_whitespace(text: str) -> str:
    return " ".join(text.split())
