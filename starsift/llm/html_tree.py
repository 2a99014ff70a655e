"""Parse possibly malformed HTML into text blocks and an element tree with subtree digests."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements start a new text block. Void elements have no content.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# Boilerplate indicators: tags, ARIA roles, and keywords in class names and ids.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer label menu nav object select svg template
    video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies foot footer masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies share sidebar social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
# Prefixes of classes that describe a state or topic, like "has-sidebar", not the element's purpose.
_DESCRIPTIVE_CLASSES = ("category-", "has-", "is-", "no-", "tag-", "with-")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

ARTICLE = "article"
MAIN = "main"
FURNITURE = "furniture"
SUSPECT = "suspect"


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element spanning the text blocks from `first` to `end` (exclusive).

    `kind` is inferred from the markup: `ARTICLE`, `MAIN`, `FURNITURE` (boilerplate), `SUSPECT`
    (boilerplate unless it wraps the article) or None. `digest` hashes its tag path and content.
    """

    tag: str
    kind: str | None
    parent: "Element | None"
    first: int
    end: int = 0
    digest: int = 0

    def holds(self, other: "Element") -> bool:
        """Return whether this element contains all text blocks of `other`."""
        return self.first <= other.first and other.end <= self.end


class Block(NamedTuple):
    """A text block, its enclosing element, and its number of non-link characters."""

    text: str
    owner: Element
    plain_chars: int


@dataclass
class Page:
    """A parsed page: text blocks in document order and non-empty elements in post-order."""

    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


class _OpenTag(NamedTuple):
    """An open tag, its nearest block-level element (possibly itself), and that element's depth."""

    tag: str
    element: Element
    element_depth: int
    path: int
    content: xxhash.xxh64
    in_article: bool = False
    in_link: bool = False
    muted: bool = False


def parse(source: str) -> Page:
    """Parse a page in one pass. Missing end tags are inferred and unmatched ones are ignored."""
    builder, position = _PageBuilder(), 0
    for match in _MARKUP.finditer(source):
        if match.start() > position:
            builder.add_text(source[position : match.start()])
        position = match.end()
        _, slash, tag, attributes = match.groups()
        if slash:
            builder.end_tag(tag.lower())
        elif tag:
            builder.start_tag(tag.lower(), attributes)
    builder.add_text(source[position:])
    builder.close_down_to(0)
    return builder.page


class _PageBuilder:
    def __init__(self) -> None:
        self.page = Page()
        self._stack = [_OpenTag("", Element("", None, None, 0), 0, 0, xxhash.xxh64())]
        self._depths = defaultdict(list, {"": [0]})
        self._texts, self._link_chars = [], 0

    def add_text(self, raw_text: str) -> None:
        top = self._stack[-1]
        if not top.muted:
            self._texts.append(text := html.unescape(raw_text))
            if top.in_link:
                self._link_chars += len(text.strip())

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._end_block()
        is_block = tag in _BLOCK_TAGS
        if tag in _VOID_TAGS or (
            not is_block and tag != "a" and attributes.endswith("/")
        ):
            return
        top = self._stack[-1]
        while is_block and (
            top.element.tag == "p" or top.element.tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self.close_down_to(top.element_depth)
            top = self._stack[-1]

        kind = _classify_element(tag, attributes, top.in_article)
        depth = len(self._stack)
        if is_block:
            self._end_block()
            element = Element(tag, kind, top.element, len(self.page.blocks))
            path_hash = xxhash.xxh64_intdigest(tag.encode(), top.path)
            in_article = top.in_article or kind in (ARTICLE, MAIN)
            open_tag = _OpenTag(
                tag,
                element,
                depth,
                path_hash,
                xxhash.xxh64(seed=path_hash),
                in_article,
                *top[6:],
            )
        else:
            skip_text = (
                top.muted
                or kind == FURNITURE
                or (kind == SUSPECT and top.element.tag != "pre")
            )
            open_tag = _OpenTag(tag, *top[1:6], top.in_link or tag == "a", skip_text)
        self._depths[tag].append(depth)
        self._stack.append(open_tag)

    def end_tag(self, tag: str) -> None:
        top = self._stack[-1]
        if tag in HEADINGS and top.element.tag in HEADINGS:
            tag = top.element.tag
        depths = self._depths.get(tag)
        if depths and (tag in _BLOCK_TAGS or depths[-1] > top.element_depth):
            self.close_down_to(depths[-1])

    def close_down_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            open_tag = self._stack[-1]
            if open_tag.element_depth == len(self._stack) - 1:
                self._end_element(open_tag)
            self._depths[open_tag.tag].pop()
            self._stack.pop()

    def _end_element(self, open_tag: _OpenTag) -> None:
        self._end_block()
        element = open_tag.element
        digest = open_tag.content.digest()
        element.end, element.digest = len(self.page.blocks), int.from_bytes(
            digest, signed=True
        )
        if element.end > element.first:
            self.page.elements.append(element)
            if element.parent:
                self._stack[-2].content.update(digest)

    def _end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            top = self._stack[-1]
            top.content.update(text.encode() + b"\n")
            self.page.blocks.append(
                Block(text, top.element, max(len(text) - self._link_chars, 0))
            )
        self._texts, self._link_chars = [], 0


def _classify_element(tag: str, attributes: str, in_article: bool) -> str | None:
    """Classify an element by its tag and attributes. An article's own header is not boilerplate."""
    if tag in _BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return FURNITURE
    tag_kind = {"article": ARTICLE, "main": MAIN, "form": SUSPECT}.get(tag)
    if not attributes or tag in ("a", "body", "html"):
        return tag_kind

    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    role = attrs.get("role", "").lower()
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", ""))
    if role in _BOILERPLATE_ROLES or is_hidden:
        return FURNITURE
    names = f"{attrs.get('class', '')} {'' if tag in HEADINGS else attrs.get('id', '')}".split()
    semantic_names = " ".join(
        name for name in names if not name.startswith(_DESCRIPTIVE_CLASSES)
    )
    words = {word.lower() for word in _WORD.findall(semantic_names)}
    if role == MAIN or tag == MAIN:
        return MAIN
    is_article_part = in_article or not words.isdisjoint(("article", "entry", "post"))
    if not words.isdisjoint(_BOILERPLATE_WORDS) or (
        "header" in words and not is_article_part
    ):
        return SUSPECT
    return (
        ARTICLE
        if role == ARTICLE or attrs.get("itemprop") == "articleBody"
        else tag_kind
    )
