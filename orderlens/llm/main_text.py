"""Extract the main text of web pages by detecting content repeated across a host's pages.

The token streams (tags and words) of a host's pages are concatenated, and a suffix array finds the
long substrings that occur on several distinct pages. Blocks covered by these substrings are
boilerplate, and the unique runs are the main text.

No task has to hold an entire host. Its pages are hash-partitioned into cohorts of bounded size,
each cohort builds a partial suffix array, and their intervals are merged by substring digest. The
host-level counts are then cogrouped with the cohorts. Both passes reuse one shuffle of the pages.
"""

from __future__ import annotations

import pickle
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from orderlens.llm.batches import map_texts
from orderlens.llm.expressions import get_shuffle_partitions
from orderlens.llm.page_body import PageLayout
from orderlens.llm.row_numbers import with_row_numbers
from orderlens.llm.suffix_array import find_distinct_substrings
from orderlens.llm.words import WordBatch
from orderlens.plans.joins import broadcast_if_small
from orderlens.plans.lineage import checkpoint

# Padding tokens, so that even a one-word block forms a long enough substring when repeated in full.
BLOCK_SEPARATOR = " <> <>"
# Text found on most of a host's pages far exceeds this fraction of pages in any random cohort.
NOTABLE_SHARE = 0.1

# The digest of the empty substring, which occurs on every page.
_EVERY_PAGE = 0
_COUNT_SCHEMA = "digest long, pages double, undeclared double, host long, cohort long"


@dataclass(frozen=True)
class BoilerplateRules:
    """Boilerplate thresholds. A block gets the repetition level that covers most of its words.

    A substring of `min_tokens` tokens is *repeated* if it occurs on at least two pages that declare
    no article, the only pages where this level matters. It is *common* if it occurs on more than
    `template_share` of the host's pages, and *template* if that is also at least `template_pages`
    pages. A cohort has about `cohort_pages` pages, or fewer if they exceed `cohort_bytes`; these
    two settings only control task size.
    """

    min_tokens: int = 8
    template_share: float = 0.6
    template_pages: int = 5
    cohort_pages: int = 256
    cohort_bytes: int = 16_000_000


class PageCohort:
    """A subset of one host's pages, with their token streams."""

    def __init__(self, pages: Sequence[PageLayout], rules: BoilerplateRules):
        self._pages, self._rules = pages, rules
        blocks = (block for page in pages for block in zip(page.markup, page.texts))
        parts = (
            part for markup, text in blocks for part in (markup + BLOCK_SEPARATOR, text)
        )
        words = WordBatch.split([part.encode() for part in parts])
        self._part_starts = np.concatenate([[0], np.cumsum(words.counts)])
        self._page_ends = np.cumsum([len(page.texts) for page in pages])
        lengths = np.diff(self._part_starts[2 * self._page_ends], prepend=0)
        self._streams = replace(words, counts=lengths)

    def substring_counts(self, weights: np.ndarray, is_whole_host: bool) -> pa.Table:
        """Return weighted ``pages`` and ``undeclared`` page counts for each relevant ``digest``."""
        streams = self._streams
        width = self._rules.min_tokens
        undeclared_weights = weights * [
            not page.declares_article for page in self._pages
        ]
        starts, (pages, undeclared) = find_distinct_substrings(
            streams.hashes, streams.counts, width, [weights, undeclared_weights]
        )
        is_relevant = (undeclared > 0) | (pages >= NOTABLE_SHARE * weights.sum())
        if is_whole_host:
            is_relevant &= pages.round() > 1
        return pa.table(
            {
                "digest": np.append(self._digests()[starts[is_relevant]], _EVERY_PAGE),
                "pages": np.append(pages[is_relevant], weights.sum()),
                "undeclared": np.append(
                    undeclared[is_relevant], undeclared_weights.sum()
                ),
            }
        )

    def main_texts(self, host_counts: pa.Table) -> list[str]:
        """Return each page's main text, given `substring_counts` summed over the whole host."""
        rules = self._rules
        digest_index = pd.Index(host_counts["digest"].to_numpy())
        pages, undeclared = (
            np.round(host_counts[name]) for name in ("pages", "undeclared")
        )
        is_common = (pages > 1) & (pages > rules.template_share * pages.max(initial=0))
        is_template = is_common & (pages >= rules.template_pages)
        digest_levels = np.sum(
            [is_common | (undeclared > 1), is_common, is_template], 0, np.int8
        )

        window_levels = np.append(digest_levels, np.int8(0))[
            digest_index.get_indexer(self._digests())
        ]
        token_levels = window_levels.copy()
        for shift in range(1, rules.min_tokens):
            np.maximum(
                token_levels[shift:], window_levels[:-shift], out=token_levels[shift:]
            )
        sizes = np.diff(self._part_starts)
        coverage = (
            np.add.reduceat(
                token_levels > level, self._part_starts[:-1], dtype=np.int32
            )
            for level in range(token_levels.max(initial=0))
        )
        levels = sum((2 * count > sizes for count in coverage), np.zeros_like(sizes))[
            1::2
        ]
        return list(
            map(
                PageLayout.main_text,
                self._pages,
                np.split(levels, self._page_ends[:-1]),
            )
        )

    def _digests(self) -> np.ndarray:
        return self._streams.windows(self._rules.min_tokens).view(np.int64)


def extract_main_text(
    pages: DataFrame,
    rules: BoilerplateRules = BoilerplateRules(),
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each row's id, URL and main ``text``, with one retained block per line.

    A null or empty page yields an empty string. A host's pages with identical HTML count as one, so
    duplicate pages and rows keep their text. Pages whose URL has no host are treated as one host.

    If containers tie, the one that ends first is chosen as the body. Pages are never truncated,
    null ids are preserved, other columns are ignored, and an empty input returns no rows.
    """

    def deserialize_cohort(rows: pa.Table) -> PageCohort:
        payloads = map(
            zstandard.ZstdDecompressor().decompress, rows["page"].to_pylist()
        )
        return PageCohort(
            [PageLayout(*pickle.loads(payload)) for payload in payloads], rules
        )

    def count_substrings(rows: pa.Table) -> pa.Table:
        is_whole_host = rows["cohorts"][0].as_py() == 1
        counts = deserialize_cohort(rows).substring_counts(
            1 / rows["copies"].to_numpy(), is_whole_host
        )
        for key in ("host", "cohort"):
            counts = counts.append_column(key, pa.repeat(rows[key][0], len(counts)))
        return counts

    def strip_boilerplate(rows: pa.Table, counts: pa.Table) -> pa.Table:
        texts = pa.array(deserialize_cohort(rows).main_texts(counts), pa.string())
        return rows.select(["id", "url"]).append_column("text", texts)

    input_df = pages.select(id_col, url_col, html_col).toDF("id", "url", "html")
    cohorts = _build_parsed_cohorts(input_df, rules).groupBy("cohort")
    # Each window partition holds at most one row per cohort.
    digest_window = Window.partitionBy("host", "digest")
    totals = {name: F.sum(name).over(digest_window) for name in ("pages", "undeclared")}
    host_counts = cohorts.applyInArrow(count_substrings, _COUNT_SCHEMA).withColumns(
        totals
    )
    repeated_counts = (
        host_counts.where(F.round("pages") > 1).drop("host").groupBy("cohort")
    )

    schema = StructType(
        [*input_df.drop("html").schema, StructField("text", StringType())]
    )
    texts = cohorts.cogroup(repeated_counts).applyInArrow(strip_boilerplate, schema)
    return texts.toDF(id_col, url_col, "text")


def _build_parsed_cohorts(pages: DataFrame, rules: BoilerplateRules) -> DataFrame:
    """Partition pages by ``cohort``, parsing and compressing first to avoid shuffling scripts."""

    def parse_pages(batch: pa.Array) -> list[bytes]:
        compress = zstandard.ZstdCompressor(level=1).compress
        return [
            compress(pickle.dumps(tuple(PageLayout.read(html))))
            for html in batch.to_pylist()
        ]

    host = lower(regexp_extract(coalesce("url", lit("")), "://([^/?#]*)", 1))
    pages = with_row_numbers(pages, "id", "row", max_repeats=rules.cohort_pages)
    pages = pages.withColumns(
        {"host": xxhash64(host), "content": xxhash64(host, "html")}
    )
    content_stats = checkpoint(
        pages.groupBy("host", "content").agg(
            F.count("*").alias("copies"), F.sum(octet_length("html")).alias("bytes")
        )
    )
    num_cohorts = greatest(
        F.sum("copies") / rules.cohort_pages, F.sum("bytes") / rules.cohort_bytes
    )
    large_hosts = (
        content_stats.groupBy("host")
        .agg(ceil(num_cohorts).alias("cohorts"))
        .where("cohorts > 1")
    )
    duplicate_counts = content_stats.select("content", "copies").where("copies > 1")

    salt = pmod(xxhash64("row", "url", "content"), col("cohorts"))
    return (
        pages.withColumn("page", map_texts(parse_pages, "binary", col("html")))
        .drop("html")
        .join(broadcast_if_small(duplicate_counts), "content", "left")
        .join(broadcast_if_small(large_hosts), "host", "left")
        .fillna(1, ["copies", "cohorts"])
        .withColumn("cohort", xxhash64("host", salt))
        .drop("content", "row")
        .repartition(get_shuffle_partitions(pages), "cohort")
    )
