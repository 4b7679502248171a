"""Test benchmark contamination detection against a brute-force n-gram search."""

import random
import re

import pytest

from orderlens.llm.contamination import drop_contaminated, find_contamination
from orderlens.plans.literals import create_literal_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    with_extra_columns,
)


def extract_normalized_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(text, items):
    words = extract_normalized_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = extract_normalized_words(item_text)
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words) - ngram_size + 1 if ngram_size else 0):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                item_ids.add(item_id)
    sorted_ids = sorted(map(str, item_ids - {None}))
    return (
        len(words),
        len(hit_positions),
        sorted_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("automaton_text_bytes", [2_000_000, 700])
def test_contamination_matches_brute_force(spark, automaton_text_bytes):
    rng = random.Random(4)
    items = [
        (item_id, generate_prose(("item", item_id % 4), 30))
        for item_id in (1, 2, 3, 10)
    ]
    items += [
        (7, "Word"),
        (7, "word"),
        (8, "la la"),
        (9, "?!"),
        (11, None),
        (None, "no id"),
    ]

    def sample_excerpt():
        start = rng.randrange(20)
        excerpt_words = rng.choice(items[:3])[1].split()[
            start : start + rng.randint(11, 16)
        ]
        return rng.choice([" ", "--", "\n_"]).join(excerpt_words)

    texts = [
        f"{generate_prose(n, 5 * n)} {sample_excerpt()} {sample_excerpt()}"
        for n in range(80)
    ]
    texts += [*EDGE_CASE_TEXTS, "LA, la la!", "sword words", "no id"]
    texts += ["word" + " x" * filler_count for filler_count in (19, 20)]
    result_df = find_contamination(
        documents(spark, texts),
        table(spark, "benchmark", items),
        automaton_text_bytes=automaton_text_bytes,
    )
    assert_same_rows(
        result_df.select("doc_id", "contamination.*").drop("hit_spans"),
        [
            (doc_id, *brute_force_overlap(text, items))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_hit_spans_locate_questions_and_answers_in_original_text(spark):
    text = "🥝 É... WHO -- goes\nthere? Not me; a Friend."
    item = ("q1", "Who goes there?", "A friend")
    benchmark_df = create_literal_df(
        spark, [item], "item_id string, question string, answer string"
    )
    result_df = find_contamination(
        documents(spark, [text]), benchmark_df, item_text_cols=["question", "answer"]
    )
    spans = result_df.first().contamination.hit_spans
    assert [text[span.start : span.end] for span in spans] == [
        "WHO -- goes\nthere",
        "a Friend",
    ]


@pytest.mark.parametrize("items", [[], [(1, generate_prose(1))]])
def test_drop_contaminated_preserves_clean_rows(spark, items):
    clean_rows = [(None, generate_prose(2)), (None, generate_prose(2)), (3, None)]
    rows = [*clean_rows, (4, generate_prose(1))]
    docs_df = with_extra_columns(
        table(spark, "documents", rows), "contamination", "_digest"
    )
    result_df = drop_contaminated(docs_df, table(spark, "benchmark", items))
    assert_same_rows(
        result_df, [(*row, "mine", "mine") for row in (clean_rows if items else rows)]
    )
