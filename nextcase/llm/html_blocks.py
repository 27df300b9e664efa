"""Split a web page into text blocks annotated with metadata from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Tag of the synthetic root element.
_ROOT_TAG = "#page"

# A paragraph at least this long in the same container as a headline identifies the main content.
_MIN_BODY_TEXT_CHARS = 200

# HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "script style title template noscript svg iframe object canvas select textarea button".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_BLOCK_TAGS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure hgroup hr html "
    "legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
).union(HEADING_TAGS, _BOILERPLATE_TAGS, [_ROOT_TAG])

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

# Keywords in classes, ids and roles that commonly indicate boilerplate around an article.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?:ad|adbox|adslot|advert[a-z]*|banner|breadcrumb|comment|commentlist|complementary|consent|contentinfo"
    r"|cookie[a-z]*|copyright|dialog|disclaimer|foot|footer|gdpr|header|masthead|menu|menubar|modal|nav|navbar"
    r"|navigation|newsletter|notice|pager|pagination|popup|promo|related|replies|reply|share|sharing|side|sidebar"
    r"|signup|social|sponsor[a-z]*|subscribe|toolbar|topbar|widget)s?(?![a-z])"
)
# Names such as ``has-sidebar`` that describe an element's context or topic rather than the element itself.
_MODIFIER = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
# A numeric character reference long enough to risk exceeding Python's digit limit for int conversion.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{600,};?")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Matches a tag, comment or declaration. As in a browser, an unclosed one runs to the end of the page.
_MARKUP = re.compile(
    r"""<(?:(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# End tag patterns for raw text elements, whose content is neither visible text nor markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</\s*+{tag}\b[^>]*+>?|\Z", re.IGNORECASE)
    for tag in ("script", "style")
}


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. A block-level element spans the page's blocks from ``first`` to ``stop`` (exclusive).

    ``block`` is the nearest block-level element, and ``article`` the nearest one marked as an article by tag or role.
    ``unseen`` flags hidden or skipped content, and ``furniture`` flags boilerplate.
    """

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    first: int = 0
    stop: int = 0
    unseen: bool = False
    in_link: bool = False
    furniture: bool = False
    has_headline: bool = False
    block: "Element | None" = None
    article: "Element | None" = None


@dataclass(slots=True)
class Block:
    """A text block. ``link_share`` is the fraction of visible characters inside links or inline boilerplate."""

    text: str
    link_share: float
    element: Element


def extract_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.read(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", html))
    for element in parser.elements:
        element.furniture |= element.parent.furniture
    return parser.blocks


class _BlockParser:
    """Non-recursive parser that tracks open elements, handling missing or unmatched end tags as a browser would."""

    def __init__(self):
        root = Element(_ROOT_TAG)
        root.block = root
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self._current = root
        self._open = Counter([_ROOT_TAG])
        self._wrappers = set()
        self._lines, self._link_characters = [[]], 0

    def read(self, html: str) -> None:
        pos = 0
        while markup := _MARKUP.search(html, pos):
            if pos < markup.start():
                self._add_text(html[pos : markup.start()])
            pos, (closing_slash, tag, attributes) = markup.end(), markup.groups()
            if closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                tag = tag.lower()
                self._start_tag(tag, attributes)
                if attributes == "/" or attributes.endswith((" /", '"/', "'/")):
                    self._end_tag(tag)
                elif tag in _RAW_TEXT_END_PATTERNS:
                    pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
                    self._end_tag(tag)
        self._add_text(html[pos:])
        self._end_tag(_ROOT_TAG)

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag == "br":
            return self._line_break()
        if tag in _BLOCK_TAGS and not self._current.unseen:
            self._end_block()
            self._end_tag("p")
            while self._current.block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end_tag(self._current.block.tag)
        elif tag == "a":
            self._end_tag("a")
        if tag not in _VOID_TAGS:
            self._enter(
                tag,
                {
                    name.lower(): value.strip("\"'")
                    for name, value in _ATTRIBUTE.findall(attributes)
                },
            )

    def _end_tag(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open[tag]:
            closed_tag = self._current.tag
            if closed_tag in _BLOCK_TAGS and not self._current.unseen:
                self._end_block()
            self._open[closed_tag] -= 1
            self._current.stop, self._current = len(self.blocks), self._current.parent

    def _add_text(self, data: str) -> None:
        if self._current.unseen:
            return
        data = unescape(data)
        self._lines[-1].append(data)
        if self._current.in_link:
            self._link_characters += sum(map(len, data.split()))

    def _end_block(self) -> None:
        if not self._lines[0]:
            return
        if lines := [
            words for parts in self._lines if (words := "".join(parts).split())
        ]:
            text = "\n".join(map(" ".join, lines))
            element = self._current.block
            self.blocks.append(
                Block(
                    text,
                    self._link_characters / (len(text) + 1 - sum(map(len, lines))),
                    element,
                )
            )
            if (
                len(text) >= _MIN_BODY_TEXT_CHARS
                and element.tag == "p"
                and element.parent.block.has_headline
            ):
                self._mark_wrappers(element.parent.block.parent)
        self._lines, self._link_characters = [[]], 0

    def _line_break(self) -> None:
        """Start a new line in the current block, or end the block if the current line is empty."""
        if self._current.unseen:
            return
        if any(map(str.strip, self._lines[-1])):
            self._lines.append([])
        else:
            self._end_block()

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._current
        role = attributes.get("role")
        element = Element(tag, parent, attributes.get("class", ""), len(self.blocks))
        element.unseen = parent.unseen or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.article = (
            element
            if tag in _BLOCK_TAGS and "article" in (tag, role)
            else parent.article
        )
        has_boilerplate_name = (
            bool(attributes)
            and tag not in ("html", "body")
            and _has_boilerplate_name(attributes)
        )
        if tag in _BLOCK_TAGS:
            # Treat a nested article as a user comment.
            element.furniture = (
                has_boilerplate_name
                or tag in _BOILERPLATE_TAGS
                or (element.article is element and bool(parent.article))
            )
        element.in_link = parent.in_link or (
            tag not in _BLOCK_TAGS
            and (has_boilerplate_name or (tag == "a" and "href" in attributes))
        )
        if "main" in (tag, role):
            self._mark_wrappers(element)
        elif tag == "h1":
            parent.block.has_headline = True
            self._mark_wrappers(element.article)
        self.elements.append(element)
        self._open[tag] += 1
        self._current = element

    def _mark_wrappers(self, element: Element | None) -> None:
        """Clear the boilerplate flag on wrappers of the main content, even forms or those with boilerplate names."""
        while (
            element
            and element not in self._wrappers
            and element.tag not in ("aside", "nav", "footer")
        ):
            self._wrappers.add(element)
            element.furniture, element = False, element.parent


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or (
        "style" in attributes and bool(_INVISIBLE_STYLE.search(attributes["style"]))
    )


def _has_boilerplate_name(attributes: dict[str, str]) -> bool:
    names = " ".join(
        attributes[key] for key in ("class", "id", "role") if key in attributes
    )
    return bool(
        names
        and _BOILERPLATE_NAME.search(
            _MODIFIER.sub("", _CAMEL_CASE_BOUNDARY.sub("-", names).lower())
        )
    )
