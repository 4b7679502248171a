"""Corpus-wide passage deduplication by hashing lines or paragraphs.

Each normalised unit is hashed to a 64-bit digest. Digests are grouped across the corpus to find the
earliest document containing each one, and all later occurrences are removed.

A passage pasted into the middle of a line changes that line's digest. To catch these, the units
also include windows of `min_words` words at content-defined positions selected by winnowing
(Schleimer, Wilkerson and Aiken, 2003). Any two copies of a passage share such a window.

The aggregation uses only digests and ranks, with one row per document and digest. Texts are
shuffled only once.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, explode, struct

from orderlens.llm.batches import map_texts
from orderlens.llm.expressions import unique_column_name
from orderlens.llm.words import GOLDEN_GAMMA, WordBatch, run_offsets, mix64
from orderlens.plans.joins import join_null_safe
from orderlens.plans.lineage import spool

_WORD_AND_SPACE = re.compile(r"\S+\s*", re.ASCII)
_LINE_BREAKS = {"line": 1, "paragraph": 2}
_RESULT_TYPE = (
    "struct<clean_text:string,removed_spans:array<struct<start:long,end:long>>>"
)


class TextUnits(NamedTuple):
    """The digests and end-exclusive word offsets of one text's units, sorted by start."""

    digests: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class PassageRules:
    """Configuration for detecting duplicate passages.

    Units are lines, or paragraphs separated by a blank line. Comparison ignores case, Unicode
    composition and whitespace. Duplicate units are removed only where together they cover at least
    `min_words` consecutive words, which preserves common phrases and short headings. A duplicate of
    at least `certain_words` words is detected at any offset, though up to
    ``certain_words - min_words`` words may remain at either end. If `certain_words` is None, only
    whole units are compared.
    """

    unit: Literal["line", "paragraph"] = "line"
    min_words: int = 32
    certain_words: int | None = 50

    def units(self, texts: Sequence[str]) -> Iterator[TextUnits]:
        """Yield the hashed units of each full text."""
        normalised = [
            unicodedata.normalize("NFC", text.casefold()).encode() for text in texts
        ]
        words = WordBatch.split(normalised)
        unit_groups = [self._lines(words)] + (
            [self._windows(words)] if self.certain_words else []
        )
        digests, starts, ends = map(np.concatenate, zip(*unit_groups))
        order = np.argsort(starts, kind="stable")
        text_starts = np.cumsum(words.counts) - words.counts
        split_points = np.searchsorted(starts[order], text_starts[1:])
        for offset, indices in zip(text_starts, np.split(order, split_points)):
            yield TextUnits(
                digests[indices], starts[indices] - offset, ends[indices] - offset
            )

    def _lines(self, words: WordBatch) -> TextUnits:
        next_word_indices = np.searchsorted(
            words.starts, np.flatnonzero(words.data == ord("\n"))
        )
        breaks_before = np.bincount(next_word_indices, minlength=len(words.starts) + 1)[
            :-1
        ]
        is_start = (breaks_before >= _LINE_BREAKS[self.unit]) | (
            run_offsets(words.counts) == 0
        )
        starts = np.flatnonzero(is_start)
        lengths = np.diff(starts, append=len(is_start))
        hashes = mix64(
            words.hashes + run_offsets(lengths).astype(np.uint64) * GOLDEN_GAMMA
        )
        return TextUnits(
            np.add.reduceat(hashes, starts).view(np.int64), starts, starts + lengths
        )

    def _windows(self, words: WordBatch) -> TextUnits:
        """Select the windows with the minimum hash among some `winnow_size` consecutive windows."""
        winnow_size = self.certain_words - self.min_words + 1
        remaining_words = np.repeat(words.counts, words.counts) - run_offsets(
            words.counts
        )
        hashes = words.windows(self.min_words)
        padded = np.pad(hashes, (0, winnow_size))
        min_hashes = hashes.copy()
        for shift in range(1, winnow_size):
            np.minimum(min_hashes, padded[shift : shift + len(hashes)], out=min_hashes)
        min_hashes[remaining_words < self.certain_words] = 0
        padded = np.pad(min_hashes, (winnow_size, 0))
        is_selected = np.zeros(len(hashes), bool)
        for shift in range(1, winnow_size + 1):
            is_selected |= hashes == padded[shift : shift + len(hashes)]
        starts = np.flatnonzero(is_selected)
        return TextUnits(hashes[starts].view(np.int64), starts, starts + self.min_words)


def remove_repeated_passages(
    docs: DataFrame,
    rules: PassageRules = PassageRules(),
    rank_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate passages, adding or replacing the ``clean_text`` and ``removed_spans`` columns.

    The first occurrence in the document with the lowest rank is kept. Ranks may be of any orderable
    type. Spans are end-exclusive code point offsets into the original text and include trailing
    whitespace. All other text is preserved exactly.

    Rows of equal rank, such as duplicate rows, are not deduplicated against each other. A row with
    a null rank is deduplicated only within itself and does not affect other rows.

    Null and empty texts are unchanged, texts are never truncated, other columns pass through, and
    an empty input returns no rows.
    """

    def hash_units(texts: pa.Array) -> list:
        return [np.unique(units.digests) for units in rules.units(texts.to_pylist())]

    def remove_duplicates(
        texts: pa.Array, taken: pa.Array, not_null_mask: pa.Array
    ) -> list:
        originals = texts.to_pylist()
        rows = zip(
            originals, rules.units(originals), taken.to_numpy(zero_copy_only=False)
        )
        return [
            _cut(*row, rules.min_words) if is_not_null else (None, [])
            for row, is_not_null in zip(rows, not_null_mask.to_pylist())
        ]

    text = col(text_col)
    digests = map_texts(hash_units, "array<long>", text).alias("digests")
    # Salt with the text hash so that many texts of equal rank don't aggregate into one huge row.
    salt = F.hash(text)
    ranked = docs.select(col(rank_col).alias("rank"), salt.alias("salt"), digests)
    occurrences = spool(
        ranked.select("rank", "salt", explode("digests").alias("digest"))
    )
    ranks = occurrences.groupBy("digest").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")
    )
    repeated = ranks.filter(col("first") < col("last")).drop("last")
    duplicates = join_null_safe(occurrences, repeated, ["digest"]).filter(
        col("rank") > col("first")
    )

    key_col, seen_col, result_col = (
        unique_column_name(docs, name) for name in ("owner", "taken", "result")
    )
    seen_by_doc = duplicates.groupBy("rank", "salt").agg(
        collect_set("digest").alias(seen_col)
    )
    seen_by_doc = seen_by_doc.select(struct("rank", "salt").alias(key_col), seen_col)
    keyed = docs.withColumn(
        key_col, struct(col(rank_col).alias("rank"), salt.alias("salt"))
    )
    joined = keyed.join(seen_by_doc, key_col, "left")
    result = map_texts(
        remove_duplicates,
        _RESULT_TYPE,
        text,
        coalesce(seen_col, array()),
        text.isNotNull(),
    )
    fields = {name: col(result_col)[name] for name in ("clean_text", "removed_spans")}
    return (
        joined.withColumn(result_col, result)
        .withColumns(fields)
        .drop(key_col, seen_col, result_col)
    )


def _cut(
    text: str, units: TextUnits, taken: np.ndarray, min_words: int
) -> tuple[str, list]:
    """Remove duplicate units and return the cleaned text with the removed spans.

    A unit is a duplicate if it occurs earlier in this text or its digest is in `taken`, the digests
    seen in earlier documents.
    """
    first_end_by_digest = dict.fromkeys(taken.tolist(), 0)
    runs: list[list[int]] = []
    for digest, start, end in zip(*(column.tolist() for column in units)):
        if start >= first_end_by_digest.setdefault(digest, end):
            if runs and start <= runs[-1][1]:
                runs[-1][1] = max(runs[-1][1], end)
            else:
                runs.append([start, end])
    runs = [run for run in runs if run[1] - run[0] >= min_words]
    if not runs:
        return text, []
    lengths = np.fromiter(map(len, _WORD_AND_SPACE.findall(text)), np.int64)
    offsets = np.cumsum([len(text) - lengths.sum(), *lengths.tolist()])
    spans = [(int(offsets[start]), int(offsets[end])) for start, end in runs]
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return (
        "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
        spans,
    )
