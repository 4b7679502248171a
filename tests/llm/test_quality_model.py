"""Test k-NN predictions against a brute-force search, and classifier accuracy on held-out data."""

import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from orderlens.llm import quality_model, queries
from orderlens.llm.quality_model import QualityClassifier, predict_knn
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    generate_prose,
    table,
    with_extra_columns,
    write_corpus,
)

TEXTS = [
    junk(doc_id // 2) if doc_id % 2 else generate_prose(doc_id) for doc_id in range(120)
]
LABELS = [(doc_id, 1 - doc_id % 2) for doc_id in range(120)]


def scores(classifier, spark, texts):
    scored_df = documents(spark, texts).select("doc_id", classifier.score(col("text")))
    return [score for _, score in sorted(scored_df.collect())]


def test_blockwise_knn_matches_brute_force(monkeypatch):
    monkeypatch.setattr(quality_model, "BLOCK_PRODUCTS", 700)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(150, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    train_vectors = vectors[:100]
    query_vectors = vectors[100:]
    labels = rng.integers(2, size=100)

    def predict_brute_force(vector):
        similarities, neighbour_labels = zip(
            *sorted(zip(train_vectors @ vector, labels))[-5:]
        )
        return np.average(neighbour_labels, weights=similarities)

    assert predict_knn(query_vectors, train_vectors, labels, 5) == pytest.approx(
        list(map(predict_brute_force, query_vectors))
    )


def test_knn_includes_all_tied_neighbours():
    assert predict_knn(np.ones((1, 1)), np.ones((4, 1)), np.array([1, 0, 1, 1]), 1) == [
        0.75
    ]


def test_held_out_accuracy_exceeds_threshold_for_each_class(spark, medium_dir):
    scores_pdf = queries.quality_scores(spark, medium_dir).toPandas()
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() > 0.95


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def train_and_score(labels):
        data_dir = write_corpus(tmp_path, documents=enumerate(TEXTS), labels=labels)
        return sorted(queries.quality_scores(spark, data_dir).collect())

    held_out = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id, _ in LABELS]
    baseline = train_and_score(LABELS)
    assert [row.held_out for row in baseline] == held_out
    assert (
        train_and_score(
            [(doc_id, label ^ held_out[doc_id]) for doc_id, label in LABELS]
        )
        == baseline
    )


def test_trains_and_scores_on_edge_case_rows(spark):
    rows = [*enumerate(TEXTS), (0, TEXTS[0]), (None, "no id"), (200, None)]
    docs_df = with_extra_columns(
        table(spark, "documents", rows), "id", "label", "quality"
    )
    labels_df = table(
        spark, "labels", [*LABELS, (0, 1), (None, 1), (1, None), (200, 1), (999, 0)]
    )
    classifier = QualityClassifier(docs_df, labels_df, max_examples=100)
    actual = scores(
        classifier,
        spark,
        [generate_prose("new"), *map(junk, range(500, 504)), *EDGE_CASE_TEXTS],
    )
    assert actual[0] > 0.9 and max(actual[1:5]) < 0.3 and actual[5:8] == [0, 0, 0]
    assert all(0 <= score <= 1 for score in actual)


def test_returns_default_scores_without_labels(spark):
    classifier = QualityClassifier(documents(spark, TEXTS), table(spark, "labels", []))
    assert scores(classifier, spark, [generate_prose(1), None]) == [0.5, 0]
