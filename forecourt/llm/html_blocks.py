"""Parse HTML, including malformed markup, into text blocks and their tag paths."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that structure body text, and elements that divide a page into regions.
TEXT_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary table tbody "
    "td tfoot th thead tr ul".split()
)
REGION_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav "
    "section".split()
)
_BLOCK_TAGS = TEXT_TAGS | REGION_TAGS
# Void elements, and the top-level document elements, which authors often omit.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_OUTER_TAGS = frozenset(["html", "head", "body"])
# Elements whose content is not readable page text.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Start tags that implicitly close an open sibling whose end tag is optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and keywords in class names, ids and roles, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies footer masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe".split()
)
_ATTRIBUTE_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" or "tag-cookies" do not identify an element's purpose.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False, repr=False)
class TagPath:
    """A chain of block elements from the root, identified by their tags and attribute tokens."""

    parent: "TagPath | None"
    tag: str
    is_named: bool = False
    is_furniture: bool = False
    in_article: bool = False
    elements: int = 0


@dataclass
class Block:
    """Text between two block boundaries, with the number of characters inside links."""

    path: TagPath
    text: str
    link_chars: int


@dataclass
class Page:
    """A parsed page: blocks in document order, and all paths with parents before children."""

    blocks: list[Block] = field(default_factory=list)
    paths: list[TagPath] = field(
        default_factory=lambda: [TagPath(None, "body", elements=1)]
    )


class _Element(NamedTuple):
    tag: str
    path: TagPath
    is_link: bool = False
    is_unread: bool = False


def parse_page(html: str) -> Page:
    """Parse a page, decoding character references and collapsing whitespace in each block."""
    parser = _PageParser()
    # Browsers treat "<![" as the start of a comment; some Python versions raise on it.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    return parser.page


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page()
        self._stack = [_Element("body", self.page.paths[0])]
        self._open: Counter[str] = Counter()
        self._known_paths: dict[tuple, TagPath] = {}
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self.end_block()
        if tag in _VOID_TAGS or tag in _OUTER_TAGS:
            return
        if tag in _BLOCK_TAGS:
            self.end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                open_tag := self._stack[-1].path.tag
            ) == "p" or open_tag in tags_to_close:
                self.handle_endtag(open_tag)

        parent = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        tokens = _tokenize_attributes(attributes)
        is_ignored = parent.is_unread or tag in _IGNORED_TAGS or _is_hidden(attributes)
        if tag in _BLOCK_TAGS:
            path = self._extend(parent.path, tag, tokens)
            path.elements += 1
        else:
            path = parent.path
            is_ignored |= path.tag != "pre" and not _BOILERPLATE_KEYWORDS.isdisjoint(
                tokens
            )
        self._stack.append(
            _Element(tag, path, parent.is_link or "href" in attributes, is_ignored)
        )
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        open_count = self._open[tag]
        while 0 < open_count == self._open[tag]:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self.end_block()
            self._open[self._stack.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.is_unread:
            self._pieces.append(data)
            if element.is_link:
                self._link_chars += len(" ".join(data.split()))

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.page.blocks.append(
                    Block(self._stack[-1].path, text, self._link_chars)
                )
            self._pieces, self._link_chars = [], 0

    def _extend(self, parent: TagPath, tag: str, tokens: tuple[str, ...]) -> TagPath:
        key = parent, tag, tokens
        if key not in self._known_paths:
            is_header = (
                tag == "header" or "header" in tokens
            ) and not parent.in_article
            matches_keyword = (
                tag not in HEADINGS and not _BOILERPLATE_KEYWORDS.isdisjoint(tokens)
            )
            is_boilerplate = is_header or matches_keyword or tag in _BOILERPLATE_TAGS
            in_article = parent.in_article or tag in ("article", "main")
            self._known_paths[key] = TagPath(
                parent, tag, bool(tokens), is_boilerplate, in_article
            )
            self.page.paths.append(self._known_paths[key])
        return self._known_paths[key]


def _tokenize_attributes(attributes: dict[str, str]) -> tuple[str, ...]:
    """Split an element's class, id and role into lowercase tokens, ignoring digits."""
    values = [
        attributes[name] for name in ("class", "id", "role") if name in attributes
    ]
    if not values:
        return ()
    return tuple(
        token.lower()
        for token in _ATTRIBUTE_TOKEN_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub("", " ".join(values))
        )
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or (
        "style" in attributes
        and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
    )
