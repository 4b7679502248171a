"""Test passage deduplication against a sequential reference and on passages embedded in lines."""

import random
import re

from pyspark.sql.functions import col

from orderlens.llm import repeated_passages
from orderlens.llm.repeated_passages import PassageRules, remove_repeated_passages
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    with_extra_columns,
    words,
)

MATCH_ALL_LINES_RULES = PassageRules(min_words=1, certain_words=None)


def clean_and_verify(docs_df, *args, **kwargs):
    """Return cleaned texts in doc_id order, checking that deleting removed_spans yields each."""
    rows = (
        remove_repeated_passages(docs_df, *args, **kwargs).orderBy("doc_id").collect()
    )
    for row in rows:
        remaining_text = row.text
        for start, end in reversed(row.removed_spans):
            remaining_text = remaining_text[:start] + remaining_text[end:]
        assert remaining_text == row.clean_text
    return [row.clean_text for row in rows]


def test_line_deduplication_matches_sequential_pass_in_rank_order(spark):
    rng, seen = random.Random(2), set()
    lines = [*words(1, 150), "Ÿes  sir", "ÿes\tsir", "y\u0308es sir ", "sir ÿes", "🥝"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 8))) for _ in range(80)]

    def keep_first_occurrence(match):
        normalized = " ".join(match[0].casefold().replace("y\u0308", "ÿ").split())
        is_new = normalized not in seen
        seen.add(normalized)
        return match[0] * is_new

    expected = [re.sub(".+\n?", keep_first_occurrence, text) for text in texts]
    assert clean_and_verify(documents(spark, texts), MATCH_ALL_LINES_RULES) == expected


def test_removes_short_duplicate_lines_only_when_consecutive(spark):
    verse = "\n".join(generate_prose(("verse", i), 8) for i in range(4))
    line = verse.split("\n")[0]
    texts = [
        verse,
        f"{generate_prose(1)}\n{line}",
        f"{generate_prose(2)}\n{verse}\n{generate_prose(3)}",
    ]
    assert clean_and_verify(documents(spark, texts)) == [
        *texts[:2],
        f"{generate_prose(2)}\n{generate_prose(3)}",
    ]


def test_detects_fifty_word_duplicates_at_any_offset(spark):
    passages = [generate_prose(("passage", i), 50) for i in range(60)]
    texts = [
        f"{generate_prose((i, 'before'), 1 + i)} {passage} {generate_prose((i, 'after'), 9)}"
        for i, passage in enumerate(passages * 2)
    ]
    clean_texts = clean_and_verify(documents(spark, texts))
    assert clean_texts[:60] == texts[:60]
    for passage, text, clean_text in zip(passages, texts[60:], clean_texts[60:]):
        prefix, suffix = text.split(passage)
        assert clean_text.startswith(prefix) and clean_text.endswith(suffix)
        assert len(text.split()) - len(clean_text.split()) >= 32


def test_deduplicates_paragraphs_with_custom_rank_column(spark):
    docs_df = documents(spark, ["a b\nc\n \nd\ne", "a\nb c\n\nd"]).withColumn(
        "rank", -col("doc_id")
    )
    rules = PassageRules("paragraph", min_words=1, certain_words=None)
    assert clean_and_verify(docs_df, rules, rank_col="rank") == ["d\ne", "a\nb c\n\nd"]


def test_handles_edge_case_rows(spark):
    text = generate_prose(1)
    unchanged_rows = [*enumerate(EDGE_CASE_TEXTS), (20, text), (20, text), (None, text)]
    docs_df = with_extra_columns(
        table(spark, "documents", [*unchanged_rows, (21, text)]), "taken", "clean_text"
    )
    result_df = remove_repeated_passages(docs_df).select(
        "doc_id", "clean_text", "taken"
    )
    assert_same_rows(result_df, [(*row, "mine") for row in [*unchanged_rows, (21, "")]])


def test_equal_rank_documents_receive_only_their_own_duplicate_digests(
    spark, monkeypatch
):
    original_cut = repeated_passages._cut

    def checked_cut(text, units, duplicate_digests, min_words):
        assert set(duplicate_digests) <= set(units.digests)
        return original_cut(text, units, duplicate_digests, min_words)

    monkeypatch.setattr(repeated_passages, "_cut", checked_cut)
    earlier_rows = [(1, generate_prose(i)) for i in range(200)]
    later_rows = [(2, f"{text}\n{generate_prose(text)}") for _, text in earlier_rows]
    result_df = remove_repeated_passages(
        table(spark, "documents", earlier_rows + later_rows)
    )
    expected = earlier_rows + [(2, generate_prose(text)) for _, text in earlier_rows]
    assert_same_rows(result_df.select("doc_id", "clean_text"), expected)
