"""Test quality metrics against a pure Python reference, and each line rule on synthetic lines."""

import random
import re
from collections import Counter

from pyspark.sql.functions import array, col, inline

from orderlens.llm.line_rules import (
    QualityRules,
    clean_documents,
    evaluate_text_quality,
)
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    generate_prose,
    table,
    with_extra_columns,
)

LINE_CASES = {
    "A plain sentence.": None,
    'She said "stop!"\r': None,
    "これは文です。": None,
    "It ends well. With a short tail": None,
    "Either | or, but really?! Yes.": None,
    " \t": None,
    f"{generate_prose(1)} Read the terms of use.": None,
    "Home | News | Sport.": "navigation",
    "Shop > Tools > Saws": "navigation",
    "Read more...": "navigation",
    "© 2031 Example. All Rights Reserved.": "boilerplate",
    "A heading without an end": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win### big$$$ today.": "punctuation",
}


def compute_reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_base_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "é#\n", "\n", "\t", "<🥝> ", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, "la " * 5, "la " * 6, "la " * 50_000]
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    metrics_df = documents(spark, texts).select(
        "doc_id", inline(array(evaluate_text_quality(col("text"))))
    )
    expected = [
        (doc_id, *compute_reference_metrics(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(metrics_df.select("doc_id", *metric_cols), expected)


def test_reports_violated_rule_for_each_line(spark):
    result_df = documents(spark, LINE_CASES).select(
        "text", QualityRules().broken_by(col("text"))
    )
    assert dict(result_df.collect()) == LINE_CASES


def test_drops_failing_lines_and_documents_over_removal_threshold(spark):
    clean_text = f"{generate_prose(1)}\n\n{generate_prose(2)}"
    borderline_text = f"{generate_prose(3)}\n{'y' * (len(generate_prose(3)) + 1)}"
    rows = [
        (1, f"Home | News | Sport\n{clean_text}\nAll rights reserved."),
        (2, borderline_text),
        (3, f"{borderline_text}y"),
    ]
    rows += [
        (None, clean_text),
        (None, clean_text),
        (4, None),
        (5, ""),
        *((6, junk(n)) for n in range(4)),
    ]
    cleaned_df = clean_documents(
        with_extra_columns(table(spark, "documents", rows), "judgement", "kept")
    )
    assert get_physical_plan(cleaned_df).count("regexp_extract_all(coalesce") <= 2
    expected = [
        (1, clean_text),
        (2, generate_prose(3)),
        (None, clean_text),
        (None, clean_text),
    ]
    assert_same_rows(cleaned_df, [(*row, "mine", "mine") for row in expected])
