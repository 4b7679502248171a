"""Benchmark contamination detection by n-gram overlap with questions or answers.

Texts are tokenised into runs of ASCII letters, digits and non-ASCII characters, with ASCII letters
lowercased. Every word n-gram in the benchmark is added to a broadcast Aho-Corasick automaton, so
the corpus is scanned once without a shuffle.

Each word is encoded as one symbol using six bits of its hash. This makes the automaton several
times smaller and faster than a character-level one. Matches are verified against the actual words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sha2,
    xxhash64,
)

from orderlens.llm.batches import map_texts, share
from orderlens.llm.expressions import unique_column_name
from orderlens.llm.words import WordBatch, to_utf8_bytes
from orderlens.plans.joins import join_null_safe, union_all
from orderlens.plans.lineage import spool

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
# An automaton uses about 130 bytes of worker memory per byte of benchmark text.
AUTOMATON_TEXT_BYTES = 2_000_000

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_RESULT_TYPE = (
    "struct<n_words:long,n_hit:long,item_ids:array<string>,"
    "hit_spans:array<struct<first_word:long,end_word:long,start:long,end:long>>>"
)


class BenchmarkAutomaton:
    """Aho-Corasick matcher for the word n-grams of the given (item id, text) pairs."""

    def __init__(
        self,
        items: Sequence[tuple[str | None, bytes]],
        window_words: int = WINDOW_WORDS,
    ):
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        self._items_of_window: dict[bytes, list[str | None]] = {}
        for (item_id, text), symbols in zip(
            items, _encode_for_automaton([text for _, text in items])
        ):
            words = _normalize_words(text)
            width = min(window_words, len(words))
            for start in range(len(words) - width + 1 if words else 0):
                ngram = b" ".join(words[start : start + width])
                self._items_of_window.setdefault(ngram, []).append(item_id)
                self._automaton.add_word(symbols[start : start + width])
        self._automaton.make_automaton()

    def scan(
        self, texts: Sequence[bytes], prior: Iterable[list[dict] | None]
    ) -> Iterator[tuple]:
        """Yield each text's match result, merged with its `prior` results from other automata."""
        for text, symbols, prior_results in zip(
            texts, _encode_for_automaton(texts), prior
        ):
            ranges, item_ids = self._occurrences(text, symbols)
            for result in prior_results or ():
                ranges += [
                    (span["first_word"], span["end_word"])
                    for span in result["hit_spans"]
                ]
                item_ids.update(result["item_ids"])
            spans = _to_original_spans(text, ranges)
            hit_word_count = sum(
                end_word - first_word for first_word, end_word, _, _ in spans
            )
            yield len(symbols), hit_word_count, sorted(item_ids - {None}), spans

    def _occurrences(
        self, text: bytes, symbols: str
    ) -> tuple[list[tuple[int, int]], set]:
        ranges, ngrams, words = [], set(), None
        for last, width in (
            self._automaton.iter(symbols) if self._items_of_window else ()
        ):
            words = words or _normalize_words(text)
            ngram = b" ".join(words[last + 1 - width : last + 1])
            if ngram in self._items_of_window:
                ranges.append((last + 1 - width, last + 1))
                ngrams.add(ngram)
        return ranges, {
            item_id for ngram in ngrams for item_id in self._items_of_window[ngram]
        }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_cols: Sequence[str] = ("text",),
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
    result_col: str = "contamination",
) -> DataFrame:
    """Add or replace `result_col`, a struct of contamination metrics with these fields:

    - ``n_words`` and ``n_hit``: the total words and the words covered by a matching n-gram;
    - ``item_ids``: the distinct ids of matching benchmark items, sorted as strings;
    - ``hit_spans``: the matching spans, as word indices and as code point offsets into the
      original text, with exclusive ends;
    - ``contaminated``: whether hits exist and cover at least `min_hit_percent` of the words.

    N-grams are built separately for each of `item_text_cols`, such as a question and its answer.
    A value with fewer than `window_words` words forms a single n-gram. Null texts in either input
    are treated as empty. Items with a null id produce hits but are omitted from ``item_ids``.
    Duplicate items count once, duplicate documents are each evaluated, and an empty benchmark
    flags no documents.

    A benchmark larger than `automaton_text_bytes` is sharded across several automata. Each shard
    adds one corpus scan and does not change the result.

    Texts are never truncated, other columns are preserved, and empty input produces an empty
    result.
    """
    items = benchmark.select(
        col(item_id_col).cast("string").alias("item_id"),
        explode(array(*item_text_cols)).alias("text"),
    ).filter(col("text").isNotNull())
    *other_shards, last_shard = _split_by_size(items, automaton_text_bytes)

    text = col(text_col)
    digest_col = unique_column_name(docs, "_digest")
    prior_col = unique_column_name(docs, "_earlier")
    null_results = lit(None).cast(f"array<{_RESULT_TYPE}>")
    keyed = docs.withColumn(digest_col, sha2(text, 256))
    if other_shards:
        scans = (
            keyed.select(
                digest_col,
                _scan(shard, window_words, text, null_results).alias(prior_col),
            )
            for shard in other_shards
        )
        hits = union_all(
            spool(scan.filter(col(prior_col)["n_hit"] > 0)) for scan in scans
        )
        hits_by_digest = hits.groupBy(digest_col).agg(
            collect_set(prior_col).alias(prior_col)
        )
        keyed = join_null_safe(keyed, hits_by_digest, [digest_col], "left")
    else:
        keyed = keyed.withColumn(prior_col, null_results)

    scanned = keyed.withColumn(
        result_col, _scan(last_shard, window_words, text, col(prior_col))
    )
    result = col(result_col)
    meets_threshold = 100 * result["n_hit"] >= min_hit_percent * result["n_words"]
    flagged_result = result.withField(
        "contaminated", (result["n_hit"] > 0) & meets_threshold
    )
    return scanned.withColumn(result_col, flagged_result).drop(digest_col, prior_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows flagged by `find_contamination` with the given options, preserving all columns."""
    result_col = unique_column_name(docs, "contamination")
    flagged = find_contamination(docs, benchmark, result_col=result_col, **options)
    return flagged.filter(~col(result_col)["contaminated"]).drop(result_col)


def _split_by_size(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition distinct items until each shard fits in `max_bytes` or has a single item."""
    items = items.distinct()
    size = F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    num_shards = 1
    while True:
        shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards))
        stats = items.groupBy(shard_id).agg(
            size.alias("size"), F.count("*").alias("items")
        )
        largest_size = stats.filter(col("items") > 1).agg(F.max("size")).first()[0] or 0
        if largest_size <= max_bytes:
            return [
                items.filter(shard_id == index) for index, _, _ in stats.collect()
            ] or [items]
        num_shards = num_shards * largest_size // max_bytes + 1


def _scan(items: DataFrame, window_words: int, text: Column, prior: Column) -> Column:
    rows = items.select("item_id", make_valid_utf8("text")).collect()
    pairs = [(item_id, item_text.encode()) for item_id, item_text in rows]
    automaton = share(items.sparkSession, BenchmarkAutomaton(pairs, window_words))

    def scan_for_benchmark(texts: pa.Array, prior_results: pa.Array) -> list:
        return list(
            automaton.value.scan(to_utf8_bytes(texts), prior_results.to_pylist())
        )

    return map_texts(scan_for_benchmark, _RESULT_TYPE, text, prior)


def _normalize_words(text: bytes) -> list[bytes]:
    return text.lower().translate(_TO_SPACES).split()


def _encode_for_automaton(texts: Sequence[bytes]) -> list[str]:
    """Encode each text as a string with one 6-bit hash symbol per word."""
    words = WordBatch.split(texts, _SEPARATORS)
    symbols = (
        ((words.hashes >> np.uint64(58)).astype(np.uint8) + ord("0")).tobytes().decode()
    )
    return [
        symbols[end - count : end]
        for count, end in zip(words.counts, np.cumsum(words.counts))
    ]


def _to_original_spans(text: bytes, ranges: Sequence[tuple[int, int]]) -> list[tuple]:
    """Merge overlapping or adjacent word ranges and add their offsets in the original text."""
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    word_spans = (
        [match.span() for match in _WORD.finditer(text.decode())] if merged else []
    )
    return [
        (start, end, word_spans[start][0], word_spans[end - 1][1])
        for start, end in merged
    ]
