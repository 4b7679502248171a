"""Select a page's main text based on how often each block is repeated across its host.

Repetition alone would remove an article that a host publishes twice, and cannot detect reader
comments or the menus of a single-page host. Page structure is therefore used in two ways. Unique
text is also dropped if it is marked as boilerplate, or appears before the headline or after the
article body. Within the body, text repeated on only a few pages is treated as a duplicate or a
quotation and is kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import IntEnum
from itertools import compress
from typing import NamedTuple

import numpy as np

from orderlens.llm.page_blocks import Region, parse_blocks

# Weight of repeated text relative to unique text when inferring a page's body.
REPEATED_WEIGHT = 0.25
# Elements that contain article text, even when it quotes another page.
PARAGRAPH_TAGS = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre".split())


class RepetitionLevel(IntEnum):
    """How widely text occurs on a host: one page, several, most, or most with a minimum count."""

    UNIQUE = 0
    REPEATED = 1
    COMMON = 2
    TEMPLATE = 3


class PageLayout(NamedTuple):
    """A page's regions and markup-derived features, with one entry per block in each feature."""

    regions: Sequence[tuple] = ()
    texts: Sequence[str] = ()
    tags: Sequence[str] = ()
    markup: Sequence[str] = ()
    is_content: Sequence[bool] = ()
    is_prose: Sequence[bool] = ()
    in_article: Sequence[bool] = ()

    @classmethod
    def read(cls, html: str) -> PageLayout:
        """Parse HTML into a page layout. Any string is accepted."""
        blocks, regions = parse_blocks(html)
        if not blocks:
            return cls()
        texts, tags, markup, is_mostly_links = zip(*blocks)
        sizes = np.array(list(map(len, texts)))
        is_content = _non_boilerplate_mask(regions, sizes, tags)
        is_headline = is_content & np.array([tag == "h1" for tag in tags])
        is_prose = is_content & ~np.array(is_mostly_links) | is_headline
        in_article = (
            _find_declared_body(regions, is_headline, sizes * is_prose) & is_content
        )
        flags = (flag.tolist() for flag in (is_content, is_prose, in_article))
        return cls(list(map(tuple, regions)), texts, tags, markup, *flags)

    @property
    def declares_article(self) -> bool:
        return any(self.in_article)

    def main_text(self, levels: np.ndarray) -> str:
        """Return the retained blocks, one per line, given each block's `RepetitionLevel`."""
        if not self.texts:
            return ""
        is_headline = np.array(self.is_content) & [tag == "h1" for tag in self.tags]
        select_blocks = (
            self._within_article if self.declares_article else self._unique_runs
        )
        return "\n".join(compress(self.texts, select_blocks(levels, is_headline)))

    def _within_article(
        self, levels: np.ndarray, is_headline: np.ndarray
    ) -> np.ndarray:
        in_body = np.array(self.in_article)
        is_template = levels == RepetitionLevel.TEMPLATE
        is_duplicate = (
            is_template[in_body].all() or is_template[in_body & is_headline].any()
        )
        is_page_headline = (
            is_headline
            & (levels < RepetitionLevel.COMMON)
            & ~is_headline[in_body].any()
        )
        return in_body & (is_duplicate | ~is_template) | is_page_headline

    def _unique_runs(self, levels: np.ndarray, is_headline: np.ndarray) -> np.ndarray:
        is_prose = np.array(self.is_prose)
        is_rare = levels < RepetitionLevel.COMMON
        is_unique = is_prose & (levels == RepetitionLevel.UNIQUE)
        is_page_headline = is_headline & is_rare
        is_paragraph = np.array([tag in PARAGRAPH_TAGS for tag in self.tags])
        is_candidate = np.array(self.is_content) & (levels < RepetitionLevel.TEMPLATE)
        weights = (is_unique + REPEATED_WEIGHT * (is_prose & is_candidate)) * [
            *map(len, self.texts)
        ]

        from_headline = np.logical_or.accumulate(is_page_headline)
        has_started = from_headline | (4 * weights[from_headline].sum() < weights.sum())
        regions = list(map(Region._make, self.regions))
        in_body, has_ended = _infer_body(
            regions, weights * has_started, is_unique & is_paragraph
        )
        is_duplicate = not is_unique[in_body].any()
        is_quoted = is_prose & is_rare & is_paragraph
        is_body_text = (
            in_body
            & is_candidate
            & (is_duplicate | is_quoted | (levels == RepetitionLevel.UNIQUE))
        )
        return (is_unique | is_page_headline | is_body_text) & has_started & ~has_ended


def _non_boilerplate_mask(
    regions: list[Region], sizes: np.ndarray, tags: Sequence[str]
) -> np.ndarray:
    """Return a mask of the blocks not excluded by markup. Article wrappers exclude nothing."""
    half_size = sizes.sum() / 2

    def is_wrapper(region: Region) -> bool:
        span = slice(region.first, region.end)
        return {"h1", "p"}.issubset(tags[span]) and sizes[span].sum() > half_size

    boilerplate = [
        region
        for region in regions
        if region.kind == "furniture" and not is_wrapper(region)
    ]
    main_regions = [region for region in regions if region.kind == "main"]
    return ~_region_mask(boilerplate, len(sizes)) & (
        _region_mask(main_regions, len(sizes)) if main_regions else True
    )


def _find_declared_body(
    regions: list[Region], is_headline: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return a mask of the blocks in articles that have a headline.

    If there are none, fall back to all articles, provided they contain at least half of the prose.
    """
    articles = [region for region in regions if region.kind == "article"]
    with_headline = [
        region for region in articles if is_headline[region.first : region.end].any()
    ]
    in_articles = _region_mask(with_headline or articles, len(weights))
    return in_articles & (
        bool(with_headline) or 2 * weights[in_articles].sum() >= weights.sum()
    )


def _infer_body(
    regions: list[Region], weights: np.ndarray, is_unique_paragraph: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for an undeclared article's body and for the blocks after the article ends.

    The body is the container with the highest weight, excluding nested containers, plus containers
    of the same style that have unique paragraphs. If that is the whole page, it is narrowed to the
    span from the first unique paragraph to the last. The article continues past the body until a
    block has zero weight or starts a new container.
    """
    block_count = len(weights)
    containers = [*regions, Region("page", "", 0, block_count)]
    parent_ids = np.zeros(block_count, np.int64)
    for index, region in reversed(list(enumerate(containers))):
        parent_ids[region.first : region.end] = index
    scores = np.bincount(parent_ids, weights, len(containers))
    paragraph_counts = np.bincount(parent_ids, is_unique_paragraph, len(containers))
    best = scores.argmax()
    sections = (
        container for container, count in zip(containers, paragraph_counts) if count
    )
    body = [
        containers[best],
        *(part for part in sections if part.style == containers[best].style),
    ]
    if containers[best].kind in ("body", "page") and is_unique_paragraph.any():
        first, last = np.flatnonzero(is_unique_paragraph)[[0, -1]]
        body = [Region("run", "", first, last + 1)]
    in_body = _region_mask(body, block_count)
    end = last = 1 + max(np.flatnonzero(in_body * weights), default=-1)
    while (
        end < block_count and weights[end] and containers[parent_ids[end]].first < last
    ):
        end += 1
    return in_body, np.arange(block_count) >= end


def _region_mask(regions: list[Region], block_count: int) -> np.ndarray:
    mask = np.zeros(block_count, bool)
    for region in regions:
        mask[region.first : region.end] = True
    return mask
