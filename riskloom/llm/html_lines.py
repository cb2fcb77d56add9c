"""Parse HTML into lines of text annotated with their enclosing markup, using the standard library's HTML parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

_FEED_CHARS = 1 << 20

# HTML tags grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
ROOT_TAGS = ("html", "body")
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# ARIA roles and class/id keywords that identify boilerplate around the main content.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright disclaimer footer login masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related replies reply share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
# Prefixes of modifier classes, which describe an element's topic or context rather than its role.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "topic-", "with-")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LONG_CHARREF_PATTERN = re.compile(r"&#([0-9]{9,})")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A block element spanning lines `start` to `end` (exclusive).

    `around` is the nearest container ancestor, and `is_furniture` marks boilerplate.
    """

    tag: str
    classes: str
    parent: "Element | None"
    start: int
    end: int = 0
    is_article: bool = False
    in_article: bool = False
    is_furniture: bool = False
    around: "Element | None" = None

    @property
    def container(self) -> "Element":
        return self if self.tag in CONTAINER_TAGS else self.around


@dataclass
class Line:
    """The text between two block boundaries. `tags` is the number of start tags since the previous line."""

    text: str
    link_chars: int
    tags: int
    element: Element


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines and its block elements in document order, starting with the root element."""
    # Truncate long character references: int() rejects thousands of digits, and eight exceed the maximum code point.
    html = _LONG_CHARREF_PATTERN.sub(
        lambda match: f"&#0{match[1].lstrip('0')[:8]}", html
    )
    parser = _LineParser()
    for start in range(0, len(html), _FEED_CHARS):
        parser.feed(html[start : start + _FEED_CHARS])
    parser.close()
    return parser.lines, parser.elements


def _tokenize_class_and_id(classes: str, element_id: str) -> frozenset[str]:
    """Split an element's class names and id into lowercase tokens, skipping modifier classes."""
    class_names = [
        name for name in classes.split() if not name.startswith(_MODIFIER_PREFIXES)
    ]
    return frozenset(
        map(
            str.lower, _NAME_TOKEN_PATTERN.findall(" ".join([*class_names, element_id]))
        )
    )


class _LineParser(HTMLParser):
    """Tracks open tags on a stack instead of building a DOM. Ignores unmatched end tags and infers missing ones."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("html", "", None, 0)]
        self._block = self.elements[0]
        self._open: list[tuple[str, bool]] = []
        self._open_tags = Counter()
        self._hiding = 0
        self._pieces: list[str] = []
        self._link_chars = self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._block.tag, ()):
                self.handle_endtag(self._block.tag)
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        role = classes = ""
        is_hidden = tag in _INVISIBLE_TAGS
        name_tokens = frozenset()
        if attrs:
            attributes = {name: value or "" for name, value in attrs}
            # Skip named anchors without an href: they are not links and are often left unclosed.
            if (
                tag == "a"
                and "href" not in attributes
                and ("name" in attributes or "id" in attributes)
            ):
                return
            role = attributes.get("role", "")
            classes = attributes.get("class", "")
            if tag in _BLOCK_TAGS and tag not in ROOT_TAGS:
                name_tokens = _tokenize_class_and_id(classes, attributes.get("id", ""))
            is_hidden = (
                is_hidden
                or "hidden" in attributes
                or "style" in attributes
                and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
            )
        self._open.append((tag, is_hidden))
        self._open_tags[tag] += 1
        self._hiding += is_hidden
        if tag in _BLOCK_TAGS:
            self._start_block(tag, role, classes, name_tokens)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        while self._open_tags[tag]:
            closed_tag, is_hidden = self._open.pop()
            self._open_tags[closed_tag] -= 1
            self._hiding -= is_hidden
            if closed_tag in _BLOCK_TAGS:
                self._end_line()
                self._block.end, self._block = len(self.lines), self._block.parent
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._hiding:
            self._pieces.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do. The base implementation raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        while self._block:
            self._block.end, self._block = len(self.lines), self._block.parent

    def _start_block(
        self, tag: str, role: str, classes: str, name_tokens: frozenset[str]
    ) -> None:
        block = Element(
            tag, classes, self._block, len(self.lines), around=self._block.container
        )
        block.is_article = tag in ("article", "main") or role in ("article", "main")
        block.in_article = (
            block.is_article
            or self._block.in_article
            or not name_tokens.isdisjoint(_ARTICLE_KEYWORDS)
        )
        # A header inside an article holds the title, so it is not treated as a page header.
        is_page_header = (tag == "header" or "header" in name_tokens) and (
            "site" in name_tokens or not block.in_article
        )
        has_boilerplate_keyword = not name_tokens.isdisjoint(_BOILERPLATE_KEYWORDS)
        block.is_furniture = (
            tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or is_page_header
            or has_boilerplate_keyword
        )
        self.elements.append(block)
        self._block = block

    def _end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.lines.append(
                    Line(
                        text, min(self._link_chars, len(text)), self._tags, self._block
                    )
                )
                self._tags = 0
            self._pieces, self._link_chars = [], 0
