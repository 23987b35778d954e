"""Event-based HTML parsing that produces one line of text per block element."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Block tags that structure body text, followed by those that structure the surrounding page.
_TEXT_BLOCK_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption address details summary hgroup hr "
    "table caption thead tbody tfoot tr td th".split()
)
_BOILERPLATE_TAGS = set("nav header footer aside form menu dialog search".split())
_LAYOUT_BLOCK_TAGS = set("html body main article section div center".split())
_BLOCK_TAGS = _TEXT_BLOCK_TAGS | _BOILERPLATE_TAGS | _LAYOUT_BLOCK_TAGS
_IGNORED_TAGS = set(
    "title script style noscript template svg iframe object canvas audio video "
    "select textarea button label".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role that mark an element as boilerplate rather than main content.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(nav(bar|igation)?|menu(bar)?|breadcrumb|pagination|pager|header|masthead|footer"
    r"|contentinfo|copyright|side(bar)?|aside|complementary|widget|related|recommended|banner"
    r"|notice|cookie|consent|gdpr|alert|popup|modal|dialog|newsletter|subscribe|signup|login|share"
    r"|sharing|social|ad|advert(isement|ising)?|sponsor(ed)?|promo(tion)?"
    r"|comment(list)?|reply|replies|discussion)s?(?![a-z])"
)
# Modifiers like "has-sidebar" or "tag-social" describe a block without identifying its role.
_MODIFIER_NAME_PATTERN = re.compile(r"\b(has|with|without|no|tag|category)[-_]\S+")
_ARTICLE_NAME_PATTERN = re.compile("entry|post|article|story", re.IGNORECASE)
_CAMEL_CASE_BOUNDARY_PATTERN = re.compile(r"(?<=[a-z])(?=[A-Z])")
_INCOMPLETE_MARKUP_PATTERN = re.compile(r"<[A-Za-z/!?]")
# Truncate to nine digits, which is already an invalid code point. The parser fails on thousands.
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,9})\d*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Block:
    """A block element. ``region`` is its enclosing article, or else the nearest layout block."""

    tag: str
    css_class: str = ""
    parent: "Block | None" = None
    region: "Block | None" = None
    is_furniture: bool = False
    has_headline: bool = False
    chars: int = 0
    first_line: int = 0
    last_line: int = -1


@dataclass
class Line:
    """A block's text, with the tag count since the previous line and the link character count."""

    text: str
    tags: int
    link_chars: int
    block: Block


def parse_lines(html: str) -> list[Line]:
    """Return a page's visible lines in order, setting ``is_furniture`` on boilerplate blocks."""
    parser = _LineParser()
    parser.feed(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", html))
    parser.close()
    root, *blocks = parser.blocks
    for block in reversed(blocks):
        block.parent.chars += block.chars
        block.parent.has_headline |= block.has_headline
        block.parent.last_line = max(block.parent.last_line, block.last_line)
    for block in blocks:
        # A form, or a block with a name like "sidebar-layout", may wrap the article itself.
        is_container = block.tag == "form" or block.tag in _LAYOUT_BLOCK_TAGS
        wraps_article = (
            is_container and block.has_headline and 2 * block.chars > root.chars
        )
        block.is_furniture = block.parent.is_furniture or (
            block.is_furniture and not wraps_article
        )
        if block.tag == "h1" and (content_block := _find_headline_block(block)):
            block.region, block.is_furniture = (
                content_block.region,
                content_block.is_furniture,
            )
    return parser.lines


@dataclass
class _OpenElement:
    tag: str
    block: Block
    unseen: bool = False
    in_link: bool = False


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        root = Block("")
        root.region = root
        self.blocks, self.lines = [root], []
        self._open = [_OpenElement("", root)]
        self._open_names = Counter()
        self._parts = []
        self._tags = 0
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self._open[-1].unseen and (
            tag in _BLOCK_TAGS or tag == "br" and self._after_break
        ):
            self._end_line()
            tags_to_close = (
                ("p", *_IMPLICIT_CLOSE_RULES.get(tag, ())) if tag in _BLOCK_TAGS else ()
            )
            while self._open[-1].block.tag in tags_to_close:
                self._close(self._open[-1].block.tag)
        self._tags += 1
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag not in _VOID_TAGS:
            self._enter(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open_names[_get_end_tag_key(tag, self._open[-1].block)]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._open[-1].in_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. The base class fails on malformed input."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Drop an unterminated trailing tag or comment. Parsing it as text takes quadratic time."""
        if not _INCOMPLETE_MARKUP_PATTERN.match(self.rawdata):
            super().close()
        self._end_line()

    def _enter(self, tag: str, attrs: dict[str, str]) -> None:
        parent = self._open[-1]
        element = _OpenElement(
            tag, parent.block, parent.unseen or tag in _IGNORED_TAGS, parent.in_link
        )
        if (
            "hidden" in attrs
            or "style" in attrs
            and _HIDDEN_STYLE_PATTERN.search(attrs["style"])
        ):
            element.unseen = True
        if tag in _BLOCK_TAGS:
            block = element.block = Block(tag, attrs.get("class", ""), parent.block)
            block.region, block.first_line = _get_region(block), len(self.lines)
            block.has_headline = tag in ("h1", "main")
            if tag not in ("html", "body", "main", *HEADING_TAGS):
                block.is_furniture = tag in _BOILERPLATE_TAGS or _has_boilerplate_name(
                    attrs
                )
            self.blocks.append(block)
        elif "href" in attrs or _has_boilerplate_name(attrs):
            element.in_link = True
        self._open.append(element)
        self._open_names[_get_end_tag_key(tag, element.block)] += 1

    def _close(self, tag: str) -> None:
        while True:
            if self._open[-1].tag in _BLOCK_TAGS and not self._open[-1].unseen:
                self._end_line()
            element = self._open.pop()
            self._open_names[_get_end_tag_key(element.tag, element.block)] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            block = self._open[-1].block
            block.chars += len(text)
            block.last_line = len(self.lines)
            self.lines.append(Line(text, self._tags, self._link_chars, block))
            self._tags = 0
        self._parts, self._link_chars, self._after_break = [], 0, False


def _get_region(block: Block) -> Block:
    parent = block.parent
    if parent.region.tag == "article" and block.tag != "article":
        return parent.region
    if block.tag not in _TEXT_BLOCK_TAGS:
        return block
    # A table cell containing paragraphs is a layout block. One with plain text is article content.
    return parent if parent.tag == "td" else parent.region


def _find_headline_block(headline: Block) -> Block | None:
    """Return the content block a headline belongs to, or None if it may just be the site name."""
    header = headline.parent
    grandparent = headline.parent.parent
    if headline.region.tag == "article":
        return headline.region
    if header.tag != "header" and "header" not in header.css_class.lower():
        return None
    return (
        grandparent
        if grandparent.tag == "main" or _ARTICLE_NAME_PATTERN.search(header.css_class)
        else None
    )


def _get_end_tag_key(tag: str, block: Block) -> str | tuple[str, Block]:
    """Return the key for matching an end tag. Inline end tags can't close their enclosing block."""
    return tag if tag in _BLOCK_TAGS or tag in _IGNORED_TAGS else (tag, block)


def _has_boilerplate_name(attrs: dict[str, str]) -> bool:
    names = " ".join(attrs[attr] for attr in ("class", "id", "role") if attr in attrs)
    if not names:
        return False
    normalized = _CAMEL_CASE_BOUNDARY_PATTERN.sub("-", names).lower()
    return bool(
        _BOILERPLATE_NAME_PATTERN.search(_MODIFIER_NAME_PATTERN.sub("", normalized))
    )
