"""Parse a page into text lines and a tree of block elements using the standard library's HTML parser."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
_CONTAINER_TAGS = set(
    "address article center details div fieldset form main section summary table tbody td th tr".split()
)
_BLOCK_TAGS = BOILERPLATE_TAGS | PROSE_TAGS | _CONTAINER_TAGS
# Maps a start tag to the open blocks it implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# A class, id or role indicates boilerplate if it has a word from the first set and none outside these three sets.
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment commentlist comments
    complementary consent contentinfo cookie cookies copyright dialog foot footer header masthead menu menubar modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply search share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar widget""".split()
)
_LAYOUT_WORDS = set(
    """area bar block bottom box buttons col column container form inline inner item left links list page panel posts
    reader right section site slot top user wrap wrapper""".split()
)
_ARTICLE_WORDS = set("article blog body content entry main post story text".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def text_to_tag_ratio(num_chars: int, num_tags: int) -> float:
    """Return characters per tag on a log scale, so that one very long paragraph does not dwarf all the others."""
    return math.log1p(num_chars / max(num_tags, 1))


def _get_boilerplate_hints(attributes: dict[str, str | None]) -> set[str]:
    """Return the boilerplate words in class, id and role. ``comment-list`` matches; ``binary-search`` and ``post ad`` don't."""
    names = " ".join(
        attributes.get(attribute) or "" for attribute in ("class", "id", "role")
    ).split()
    word_sets = [
        words
        for name in names
        if (words := {word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)})
    ]
    if any(words <= _ARTICLE_WORDS for words in word_sets):
        return set()
    candidates = (words - _LAYOUT_WORDS - _ARTICLE_WORDS for words in word_sets)
    return set().union(*[words for words in candidates if words <= _BOILERPLATE_WORDS])


@dataclass(eq=False, repr=False)
class Block:
    """A block element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    parent: Block | None = None
    path: int = 0  # ID shared by all blocks with the same tag path from the root
    name: str = ""
    declared: set[str] = field(default_factory=set)
    first: int = 0
    end: int = 0
    children: list[Block] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.container = self.parent.container if self.tag in PROSE_TAGS else self
        self.named = bool(self.declared) and self.tag not in HEADING_TAGS
        self.is_header = self.tag == "header" or (
            self.named and self.declared == {"header"}
        )
        self.is_nested_article = self.tag == "article" and self.parent.in_article
        self.in_article = self.tag == "article" or (
            self.parent is not None and self.parent.in_article
        )


@dataclass
class Line:
    """The text between two block boundaries."""

    text: str
    plain: int  # number of characters outside links
    tags: int  # number of tags since the previous line
    inline: int  # number of inline elements opened in this line
    named: bool  # whether all the text is inside inline elements with boilerplate hints
    block: Block

    @property
    def ratio(self) -> float:
        """The line's :func:`text_to_tag_ratio`, excluding link text."""
        return text_to_tag_ratio(self.plain, self.tags)

    @property
    def is_link(self) -> bool:
        """Whether most of the text is link text."""
        return 2 * self.plain < len(self.text)


class PageParser(HTMLParser):
    """Collects lines and builds the block tree in a single pass. Tolerates unclosed and unmatched tags."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.blocks = [Block("body")]
        self._path = [self.blocks[0]]
        self._paths: dict[tuple[int, str], int] = {}
        self._stack: list[tuple[str, bool, bool]] = []
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._unread = self._named = self._linked = self._unnamed = self._tags = (
            self._inline
        ) = 0
        self.feed(html)
        self.close()
        self._end_line()
        for block in self._path:
            block.end = len(self.lines)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_line()
        while tag in _BLOCK_TAGS and (
            self._path[-1].tag == "p"
            or self._path[-1].tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close(self._path[-1].tag)
        self._tags += 1
        self._inline += (
            tag not in _BLOCK_TAGS and tag not in ("br", "hr") and not self._unread
        )
        if tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open[tag]:
            self._close(tag)
        elif tag in ("p", "br"):
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._open["a"] else 0
            self._unnamed += not self._named and not data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a bogus comment, as browsers do. Some Python versions raise on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        is_skipped, hints = tag in _SKIPPED_TAGS, set()
        if attributes:
            is_skipped = (
                is_skipped
                or "hidden" in attributes
                or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
                is not None
            )
            hints = (
                set()
                if self._open["pre"] or self._open["code"]
                else _get_boilerplate_hints(attributes)
            )
        if tag in _BLOCK_TAGS:
            parent = self._path[-1]
            path_id = self._paths.setdefault((parent.path, tag), len(self._paths) + 1)
            block = Block(
                tag,
                parent,
                path_id,
                attributes.get("class") or "",
                hints,
                first=len(self.lines),
            )
            parent.children.append(block)
            self._path.append(block)
            self.blocks.append(block)
        is_inline_boilerplate = bool(hints) and tag not in _BLOCK_TAGS
        self._stack.append((tag, is_skipped, is_inline_boilerplate))
        self._open[tag] += 1
        self._unread += is_skipped
        self._named += is_inline_boilerplate

    def _close(self, target_tag: str) -> None:
        tag = None
        while tag != target_tag:
            # An inline end tag cannot close a block that was opened after its start tag.
            if (
                self._stack[-1][0] in _BLOCK_TAGS
                and target_tag not in _BLOCK_TAGS
                and target_tag not in _SKIPPED_TAGS
            ):
                return
            tag, is_skipped, is_inline_boilerplate = self._stack.pop()
            self._open[tag] -= 1
            self._unread -= is_skipped
            self._named -= is_inline_boilerplate
            if tag in _BLOCK_TAGS:
                self._end_line()
                self._path.pop().end = len(self.lines)

    def _end_line(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            non_link_chars = max(len(text) - self._linked, 0)
            self.lines.append(
                Line(
                    text,
                    non_link_chars,
                    self._tags,
                    self._inline,
                    not self._unnamed,
                    self._path[-1],
                )
            )
            self._tags = 0
        self._pieces, self._linked, self._unnamed, self._inline = [], 0, 0, 0
