"""Entry points that run each corpus operator on a data directory.

The directory holds the tables ``documents`` (doc_id, text), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, quality).
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    sha2,
    size,
    transform,
)

from orderlens.llm.contamination import find_contamination
from orderlens.llm.line_rules import evaluate_text_quality
from orderlens.llm.main_text import extract_main_text
from orderlens.llm.near_duplicates import cluster_near_duplicates
from orderlens.llm.quality_model import MIN_SCORE, QualityClassifier
from orderlens.llm.repeated_passages import remove_repeated_passages
from orderlens.llm.secret_scan import GENERIC_KINDS, find_secrets
from orderlens.llm.sharding import shard_documents
from orderlens.llm.tokenization import PieceTokenizer
from orderlens.llm.url_rules import ALLOW, BLOCK, apply_url_rules, create_rules_df
from orderlens.sources.tables import read_table

FOLDS = 4
HELD_OUT_FOLD = 2

# Crawl rules as (host, path prefix, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its canonical document."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("is_duplicate", col("doc_id") != col("class_id"))


def piece_encoding(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether the encoding round-trips."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return PieceTokenizer(spark, model_path).encode_rows(docs).drop("text")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 byte-balanced shards, with a checksum of its text.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard would move
    every boundary.
    """
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    docs = read_table(spark, data_dir, "documents").withColumn("text_crc32", checksum)
    return shard_documents(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, the lines removed by cleaning, and the verdict."""
    docs = read_table(spark, data_dir, "documents")
    metrics = docs.select("doc_id", inline(array(evaluate_text_quality(col("text")))))
    return metrics.withColumn("clean_chars", length("clean_text").cast("long")).drop(
        "clean_text"
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and matching rule in `URL_RULES`. Unmatched pages are allowed."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, without exposing the values.

    The generic kinds are counted, and ``base_sha256`` is a digest of their spans.
    """
    generic_names = [kind.name for kind in GENERIC_KINDS]

    def filter_by_kind(*names: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*names))

    def format_secret_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return concat_ws(",", spans)

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in generic_names
        ),
        sha2(format_secret_spans(filter_by_kind(*generic_names)), 256).alias(
            "base_sha256"
        ),
        format_secret_spans(col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen earlier in the corpus and report each document's removed spans."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    removed_chars = coalesce(length("text") - length("clean_text"), lit(0))
    return cleaned.select(
        "doc_id",
        col("clean_text").alias("text"),
        size("removed_spans").cast("long").alias("n_removed"),
        removed_chars.cast("long").alias("removed_chars"),
        _format_spans(col("removed_spans")).alias("removed_spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: overlap size, matched items and spans."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contamination = find_contamination(docs, benchmark).select(
        "doc_id", "contamination.*"
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
        _format_spans(col("hit_spans")).alias("hit_spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents held out from training."""
    score = quality_classifier(spark, data_dir).score(col("text"))
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a classifier on the labelled documents, holding out a quarter for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return QualityClassifier(read_table(spark, data_dir, "documents"), labels)


def get_reference_sql(query_name: str) -> str:
    """Return the brute-force DuckDB SQL used to validate a query's result on small tables."""
    return Path(__file__).with_name(f"{query_name}.sql").read_text(encoding="utf-8")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD


def _format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``start:end`` pairs."""
    pairs = transform(spans, lambda span: concat_ws(":", span["start"], span["end"]))
    return concat_ws(",", pairs)
