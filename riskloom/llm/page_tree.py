"""Parse HTML, even if malformed, into a tree of block elements and a list of text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Paragraph tags hold a single paragraph; block tags are all tags that start a new text block.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dt figcaption li p pre summary td th".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | set(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup "
    "main menu nav ol section table tr ul".split()
)
# Void elements, and the open elements (other than <p>) that each start tag implicitly closes.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, ARIA roles and class/id keywords that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe label menu nav noscript object script select "
    "style svg template textarea title video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_COMMENT_WORDS = frozenset("comment commentlist comments disqus replies reply".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related share sidebar social sponsor sponsored subscribe toolbar "
    "widget".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Element:
    """A node in the element tree.

    ``is_furniture`` marks definite boilerplate. ``is_suspect`` marks an element whose tag or
    attributes suggest boilerplate; it is treated as such unless it wraps the article.
    """

    tag: str
    parent: "Element | None"
    names: frozenset[str] = frozenset()
    article: "Element | None" = None
    is_furniture: bool = False
    is_suspect: bool = False


@dataclass(frozen=True)
class TextBlock:
    """The text between two block boundaries. ``linked`` counts its characters inside links."""

    owner: Element
    text: str
    linked: int


def parse_html(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return the elements (parents first) and non-empty text blocks, both in document order."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
    builder.close()
    builder.end_block()
    return builder.elements, builder.blocks


class _TreeBuilder(HTMLParser):
    """Builds the element tree. Inline tags create elements only when they enclose boilerplate."""

    def __init__(self):
        super().__init__()
        self.elements = [Element("body", None)]
        self.blocks = []
        self._current = self.elements[0]
        self._open_tags = Counter()
        self._pieces = []
        self._linked = 0
        self._link_owner = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if tag in BLOCK_TAGS or tag == "hr":
            self.end_block()
            self.handle_endtag("p")
            while (
                self._current.tag in HEADING_TAGS
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close_current()
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a" and "href" in attributes:
            self._link_owner = self._current
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        element = self._element(tag, attributes)
        if tag in BLOCK_TAGS or element.is_furniture:
            self.elements.append(element)
            self._current = element
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_owner = None
        if tag in BLOCK_TAGS:
            self.end_block()
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(target_depth, 0):
            self._close_current()

    def handle_data(self, data: str) -> None:
        if not self._current.is_furniture:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._link_owner else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            owner = self._current
            while owner.is_furniture:
                owner = owner.parent
            self.blocks.append(TextBlock(owner, text, min(self._linked, len(text))))
        self._pieces, self._linked = [], 0

    def _close_current(self) -> None:
        if self._link_owner is self._current:
            self._link_owner = None
        self._open_tags[self._current.tag] -= 1
        self._current = self._current.parent

    def _element(self, tag: str, attributes: dict[str, str]) -> Element:
        parent = self._current
        attribute_text = " ".join(
            attributes.get(name, "") for name in ("class", "id", "itemprop", "role")
        )
        names = frozenset(
            map(
                str.lower,
                _NAME_WORD_PATTERN.findall(
                    _MODIFIER_CLASS_PATTERN.sub("", attribute_text)
                ),
            )
        )
        # Ignore class/id keywords on headings (they describe the topic) and inside <pre> blocks
        # (they are syntax highlighting classes).
        keywords = (
            set() if tag in HEADING_TAGS or self._open_tags["pre"] else names | {tag}
        )
        if parent.article:
            keywords -= {"header"}
        is_suspect = tag == "form" or not _BOILERPLATE_WORDS.isdisjoint(keywords)
        is_boilerplate = (
            parent.is_furniture
            or tag in _BOILERPLATE_TAGS
            or attributes.get("role") in _BOILERPLATE_ROLES
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
            or not _COMMENT_WORDS.isdisjoint(keywords)
            or (is_suspect and tag not in BLOCK_TAGS)
        )
        element = Element(
            tag, parent, names, parent.article, is_boilerplate, is_suspect
        )
        if tag == "article" and not parent.article:
            element.article = element
        return element
