"""Test every corpus query for row coverage, output schema and handling of empty tables."""

import re
import zlib
from hashlib import sha256

import pytest

import corpus_pipeline
from orderlens.llm import __main__ as command_line
from orderlens.llm import queries
from tests.comparison import assert_same_rows, fetch_sql_rows, get_physical_plan
from tests.llm.corpus import write_corpus

LEADING_COLUMNS = {
    queries.near_duplicates: "doc_id bigint, class_id bigint",
    queries.piece_encoding: "doc_id bigint, token_ids array<int>",
    queries.balanced_shards: (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
        "grown_shard int"
    ),
    queries.quality_rules: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean"
    ),
    queries.page_text: "page_id bigint, url string, text string, n_chars bigint",
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    queries.secret_spans: (
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
        "spans string"
    ),
    queries.repeated_passages: "doc_id bigint, text string, n_removed bigint",
    queries.benchmark_overlap: (
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
        "contaminated boolean"
    ),
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
}
JVM_ONLY_QUERIES = (
    queries.balanced_shards,
    queries.quality_rules,
    queries.url_verdicts,
)
SHUFFLE_FREE_QUERIES = (
    queries.piece_encoding,
    queries.quality_rules,
    queries.secret_spans,
    queries.benchmark_overlap,
    queries.quality_scores,
)


@pytest.mark.parametrize("query", LEADING_COLUMNS)
def test_returns_one_row_per_input_row(spark, small_dir, query):
    result_df = query(spark, small_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(LEADING_COLUMNS[query])
    id_col = result_df.columns[0]
    expected_ids = fetch_sql_rows(
        f"SELECT {id_col} FROM {'pages' if id_col == 'page_id' else 'documents'}",
        small_dir,
    )
    assert sorted(row[:1] for row in result_df.collect()) == sorted(expected_ids)

    plan = get_physical_plan(result_df)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert query not in JVM_ONLY_QUERIES or not re.search(
        "Python|Pandas|Arrow|ExistingRDD", plan
    )
    assert query not in SHUFFLE_FREE_QUERIES or "Exchange" not in plan


@pytest.mark.parametrize("query", [*LEADING_COLUMNS, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_digests_match_expected_findings(spark, tmp_path):
    # The token and the card number are fake test values.
    text = f"é who goes there token={'0a' * 12} 4000000000000002"
    benchmark = [(10, "Who goes"), (9, "there?"), (8, "elsewhere")]
    data_dir = write_corpus(
        tmp_path, documents=[(1, text), (2, None)], benchmark=benchmark
    )
    base_spans = "assign:17:47,hex:23:47"
    assert_same_rows(
        queries.secret_spans(spark, data_dir),
        [
            (1, 1, 0, 1, digest(base_spans), f"{base_spans},card:48:64"),
            (2, 0, 0, 0, digest(""), ""),
        ],
    )
    assert_same_rows(
        queries.benchmark_overlap(spark, data_dir),
        [
            (1, 7, 3, 2, digest("10,9"), True, "2:16"),
            (2, 0, 0, 0, digest(""), False, ""),
        ],
    )
    assert_same_rows(
        queries.balanced_shards(spark, data_dir).drop("shard", "slot"),
        [(1, 81, zlib.crc32(text.encode()), "bytes", None), (2, 16, 0, "bytes", None)],
    )


def test_cli_saves_url_verdicts_for_configured_rules(spark, tmp_path, monkeypatch):
    verdicts = {
        "http://WWW.example.com/en/1": ("www.example.com/en/", "allow"),
        "http://m.example.com/en/?q": ("example.com/en/", "block"),
        "http://example.com/english": ("com/", "allow"),
        "http://example.net/fr/": ("net/fr/", "block"),
        "http://example.com": (None, "allow"),
    }
    data_dir = write_corpus(tmp_path, pages=enumerate(verdicts))
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        ["url_verdicts", "--input", data_dir, "--save", f"{data_dir}/out"]
    )
    assert_same_rows(
        spark.read.parquet(f"{data_dir}/out").select("page_id", "rule", "verdict"),
        [(page_id, *verdict) for page_id, verdict in enumerate(verdicts.values())],
    )
