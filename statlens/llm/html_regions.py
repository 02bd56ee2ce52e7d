"""Select the article's lines, starting from the lines classified as content by their smoothed text-to-tag ratio.

The container with the most content is the article's core. The region expands to siblings that continue its content
and is extended to whole blocks, so that short paragraphs are not lost. Blocks inside the region are then rechecked
against their unsmoothed ratio, since smoothing inflates the score of a small ad between two long paragraphs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from itertools import accumulate, pairwise, takewhile

import numpy as np

from statlens.llm.html_lines import (
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Block,
    Line,
    PageParser,
    text_to_tag_ratio,
)

# Score multipliers for a container that starts with a headline and for one inside an article element.
_HEADLINE_WEIGHT, _ARTICLE_WEIGHT = 4, 2
# Characters added to each container before applying the multipliers, so that a very short article outscores a notice.
_HEAD_START = 60
# Maximum size at which neighbouring content counts as small, as a fraction of the region's content.
_SMALL = 0.2
# Minimum number of link lines that count as a menu.
_MENU = 3
# Blocks treated as article text regardless of their tag count.
_MARKUP_HEAVY_TAGS = {"pre", "td", "th", "figcaption"}
_TEXT_BLOCK_TAGS = PROSE_TAGS | _MARKUP_HEAVY_TAGS


class _LinePrefixSums:
    """Prefix sums of a per-line metric, for computing its total over any block or line range."""

    def __init__(self, line_values: Iterable[int]) -> None:
        self._running = list(accumulate(line_values, initial=0))

    def __call__(self, block: Block) -> int:
        return self.between(block.first, block.end)

    def between(self, start: int, end: int) -> int:
        return self._running[end] - self._running[start]


class ContentRegions:
    """The content regions of a page, formed by the lines whose ``density`` is at least ``threshold``."""

    def __init__(self, page: PageParser, density: np.ndarray, threshold: float) -> None:
        self._lines = page.lines
        self._body = page.blocks[0]
        self._threshold = threshold
        self._text = _LinePrefixSums(line.plain for line in page.lines)
        self._tags = _LinePrefixSums(line.tags for line in page.lines)
        self._inline = _LinePrefixSums(line.inline for line in page.lines)
        self._links = _LinePrefixSums(line.is_link for line in page.lines)
        self._headlines = _LinePrefixSums(line.block.tag == "h1" for line in page.lines)
        self._heavy = _LinePrefixSums(
            line.block.tag in _MARKUP_HEAVY_TAGS for line in page.lines
        )

        is_excluded = {None: False}
        for block in page.blocks:
            is_excluded[block] = is_excluded[block.parent] or self._stands_apart(block)
        self.dense = density >= threshold
        self.eligible = np.array(
            [
                line.plain > 0 and not line.named and not is_excluded[line.block]
                for line in page.lines
            ]
        )
        self.content = self.dense & self.eligible
        self._content_lines = [
            line for line, is_content in zip(page.lines, self.content) if is_content
        ]
        self._content = _LinePrefixSums(
            line.plain * is_content
            for line, is_content in zip(page.lines, self.content.tolist())
        )

    def _stands_apart(self, block: Block) -> bool:
        """Return whether a block is excluded from containing the core.

        Forms, nested articles and blocks with boilerplate hints are allowed if they wrap a headline and most of the page.
        """
        if block.tag in BOILERPLATE_TAGS:
            return True
        is_suspect = block.named or block.tag == "form" or block.is_nested_article
        return is_suspect and not (
            self._headlines(block) and 2 * self._text(block) > self._text(self._body)
        )

    def _core(self) -> Line:
        """Return the longest content line of the highest-scoring container, preferring non-heading lines."""
        content_chars = Counter()
        for line in self._content_lines:
            content_chars[line.block.container] += line.plain
        headline_containers = {
            pair_line.block.container
            for pair in pairwise(self._lines)
            if pair[0].block.tag == "h1"
            for pair_line in pair
        }
        headline_containers &= {
            line.block.container for line in self._lines if line.block.tag == "p"
        }

        def score_container(block: Block) -> int:
            factor = (
                _HEADLINE_WEIGHT ** (block in headline_containers)
                * _ARTICLE_WEIGHT**block.in_article
            )
            return factor * (content_chars[block] + _HEAD_START)

        core = max(content_chars, key=score_container)
        core_lines = (
            line for line in self._content_lines if line.block.container is core
        )
        return max(
            core_lines,
            key=lambda line: (line.block.tag not in HEADING_TAGS, line.plain),
        )

    def _region(self, core: Block, count_same_path: _LinePrefixSums) -> Block:
        """Expand the core to its highest ancestor in which the article continues."""

        def continues_article(sibling: Block, current: Block) -> bool:
            if sibling.tag in PROSE_TAGS:
                return self._content(sibling) > (
                    _SMALL * self._content(current)
                    if current.parent is self._body
                    else 0
                )
            if sibling.tag == current.tag == "section":
                return self._content(sibling) > 0
            is_similar = (
                (sibling.tag, sibling.name) == (current.tag, current.name)
                and count_same_path(sibling)
                and self._content(sibling)
            )
            return bool(is_similar and (current.name or not self._links(sibling)))

        def adds_headline(parent: Block) -> bool:
            """Check for an article headline. A menu below it or more content after the region indicates a site title."""
            if (
                parent is self._body
                or self._headlines(region)
                or not self._headlines.between(parent.first, region.end)
            ):
                return False
            has_little_trailing_content = self._content.between(
                region.end, parent.end
            ) <= _SMALL * self._content(region)
            return parent.tag == "main" or (
                has_little_trailing_content
                and self._links.between(parent.first, region.first) < _MENU
            )

        region = block = core
        while block.tag != "article" and (parent := block.parent):
            siblings = (child for child in parent.children if child is not block)
            if (
                parent.tag == "article"
                or adds_headline(parent)
                or any(continues_article(sibling, block) for sibling in siblings)
            ):
                region = parent
            block = parent
        return region

    def _is_sparse(self, block: Block) -> bool:
        return text_to_tag_ratio(self._text(block), self._tags(block)) < self._threshold

    def _is_dense_prose(self, block: Block) -> bool:
        """Return whether a block is dense and mostly its own paragraphs rather than bare text or nested containers."""
        paragraph_chars = sum(
            self._text(node)
            for node in [block, *block.children]
            if node.tag in ("p", "li", "blockquote")
        )
        return 2 * paragraph_chars > self._text(block) and not self._is_sparse(block)

    def _is_foreign(
        self, block: Block, span: range, count_same_path: _LinePrefixSums, core: Block
    ) -> bool:
        """Return whether a block inside the region is boilerplate. ``span`` covers the article's dense paragraphs."""
        num_lines = block.end - block.first
        if block.is_header:
            precedes_headline = (
                self._lines[span.start].block.tag == "h1" and span.start >= block.end
            )
            return not (
                block.in_article
                or (
                    self._headlines(block)
                    and block.parent is not self._body
                    and not precedes_headline
                )
            )
        if (
            block.tag in BOILERPLATE_TAGS
            or block.tag == "form"
            or block.is_nested_article
        ):
            return True
        if block.named:
            # A boilerplate hint needs a second signal: sparse or bare text, or a position outside the paragraph span.
            is_article_section = (
                block.tag == core.tag == "section" and block.name == core.name
            )
            return not (
                self._is_dense_prose(block)
                and (block.first in span or is_article_section)
            )
        if not self._is_sparse(block) or self._heavy(block) or self._headlines(block):
            return False
        if block.tag in PROSE_TAGS:
            return (
                block.tag in ("ul", "ol") and self._links(block) == num_lines >= _MENU
            )
        return 2 * self._inline(block) >= num_lines and not (
            count_same_path(block) and block.name == core.name
        )

    def article(self) -> list[Line]:
        """Return the lines of the main region, or an empty list if the page has no content."""
        if not self._content_lines:
            return []
        core_line, lines = self._core(), self._lines
        core = core_line.block.container
        has_same_path = [
            line.block.path == core_line.block.path and not line.is_link
            for line in lines
        ]
        is_prose = [
            same_path or line.block.tag in _TEXT_BLOCK_TAGS
            for line, same_path in zip(lines, has_same_path)
        ]
        count_same_path = _LinePrefixSums(has_same_path)
        region = self._region(core, count_same_path)
        paragraph_indices = [
            i
            for i in range(region.first, region.end)
            if self.content[i] and is_prose[i]
        ] or [core.first]
        span = range(paragraph_indices[0], paragraph_indices[-1] + 1)

        keep_mask = np.zeros(len(lines), bool)
        stack = list(region.children)
        keep_mask[region.first : region.end] = [
            not self._is_stray(line) for line in lines[region.first : region.end]
        ]
        while stack:
            block = stack.pop()
            contains_core = block.first <= core.first and core.end <= block.end
            if not contains_core and self._is_foreign(
                block, span, count_same_path, core
            ):
                keep_mask[block.first : block.end] = False
            else:
                stack += block.children

        # With no article element as a boundary, extend outwards from the dense paragraphs until a menu is reached.
        for outward_indices in (
            range(span.start - 1, region.first - 1, -1),
            range(span.stop, region.end),
        ):
            reachable = set(
                takewhile(
                    lambda i: keep_mask[i] or not lines[i].is_link, outward_indices
                )
            )
            for i in outward_indices if region.tag != "article" else ():
                keep_mask[i] &= is_prose[i] and (
                    i in reachable or lines[i].block.tag == "h1"
                )
        if (
            region.first
            and not self._headlines(region)
            and self.eligible[region.first - 1]
        ):
            keep_mask[region.first - 1] = lines[region.first - 1].block.tag == "h1"
        return [line for line, keep in zip(lines, keep_mask) if keep]

    def _is_stray(self, line: Line) -> bool:
        """Return whether a line is outside any text block and is either a sparse link or entirely inline boilerplate."""
        is_bare_text = line.block.tag not in _TEXT_BLOCK_TAGS
        return is_bare_text and (
            line.named or (line.is_link and line.ratio < self._threshold)
        )
