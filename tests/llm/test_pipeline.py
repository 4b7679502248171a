"""Test the pipeline on a corpus with a known case for each stage. The credential is fake."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from orderlens.llm.tokenization import default_model_path
from orderlens.plans.lineage import spool
from tests import samples
from tests.llm.corpus import (
    junk,
    generate_prose,
    table,
    with_extra_columns,
    write_corpus,
)

HIGH_QUALITY_DOCS = {doc_id: generate_prose(doc_id) for doc_id in range(40)} | {
    40: generate_prose("long", 30_000)
}
LOW_QUALITY_DOCS = {doc_id: junk(doc_id) for doc_id in range(100, 160)}
DUPLICATE_DOCS = {201: HIGH_QUALITY_DOCS[1], 202: f"{HIGH_QUALITY_DOCS[2]} More."}
CONTAMINATED_DOCS = {203: f"{generate_prose(203)} {generate_prose('question', 20)}"}
DOCS_WITH_SECRETS = {204: f"{generate_prose(204)} password=made-up-value"}
ROWS = [
    *(
        HIGH_QUALITY_DOCS
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | CONTAMINATED_DOCS
        | DOCS_WITH_SECRETS
    ).items(),
    (3, HIGH_QUALITY_DOCS[3]),
    (205, None),
    (206, ""),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=ROWS,
        labels=[
            (doc_id, int(doc_id in HIGH_QUALITY_DOCS))
            for doc_id in HIGH_QUALITY_DOCS | LOW_QUALITY_DOCS
        ],
        benchmark=[(1, generate_prose("question", 20))],
    )


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, corpus_dir):
    extra_cols = [
        "score",
        "class_id",
        "contamination",
        "secrets",
        "redacted",
        "token_ids",
    ]
    docs_df = with_extra_columns(table(spark, "documents", ROWS), *extra_cols)
    expected_dtypes = docs_df.dtypes
    expected_ids = [doc_id for doc_id, _ in ROWS]
    dropped_ids_by_stage = [
        [*LOW_QUALITY_DOCS, 205, 206],
        [*DUPLICATE_DOCS, 3],
        CONTAMINATED_DOCS,
        [],
    ]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs_df = spool(stage(spark, docs_df, corpus_dir))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert docs_df.dtypes == expected_dtypes
        rows = docs_df.drop("text").collect()
        assert sorted(rows) == [
            (doc_id, *["mine"] * len(extra_cols)) for doc_id in sorted(expected_ids)
        ]


def test_interrupted_run_resumes_and_completes_tokenization(
    spark, corpus_dir, tmp_path, monkeypatch
):
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, samples.stop) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(samples.Stop):
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    rows = corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).collect()

    tokenizer = SentencePieceProcessor(model_file=default_model_path())
    expected = HIGH_QUALITY_DOCS | {204: f"{generate_prose(204)} password=[REDACTED]"}
    decoded = [(row.doc_id, tokenizer.decode(row.token_ids)) for row in rows]
    assert sorted(decoded) == list(expected.items())
    assert all(row.round_trip for row in rows)
