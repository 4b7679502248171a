"""Five-stage pipeline that converts raw documents into training tokens.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder contains ``documents``, ``labels`` and ``benchmark``. Each stage consumes the full
output of the previous one, and all but the last preserve the input columns, including extra ones.
Every stage processes texts without truncation and returns no rows for an empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from orderlens import build_session
from orderlens.llm.contamination import drop_contaminated
from orderlens.llm.near_duplicates import drop_near_duplicates
from orderlens.llm.quality_model import MIN_SCORE
from orderlens.llm.queries import quality_classifier
from orderlens.llm.secret_scan import redact_secrets
from orderlens.llm.tokenization import PieceTokenizer
from orderlens.plans.lineage import new_scratch_path
from orderlens.sources.paths import child_path, matching
from orderlens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier, including null and empty texts.

    Rows scoring exactly at the threshold are kept. Duplicates are not removed.
    """
    return docs.filter(
        quality_classifier(spark, sf_dir).score(col("text")) >= MIN_SCORE
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest-id row per cluster of exact or near duplicates.

    Null and empty texts form one cluster. Rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the words overlap with the benchmark.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` where the text changes. No rows are dropped.

    Null and empty texts are unchanged, and overlapping secrets are merged into one redaction.
    """
    return redact_secrets(
        docs, length_col="n_chars" if "n_chars" in docs.columns else None
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's id, SentencePiece ids and round-trip flag. Null text counts as empty."""
    encoded = PieceTokenizer(spark).encode_rows(docs.select("doc_id", "text"))
    return encoded.drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage is written as Parquet to `out_dir` (default: a new shared scratch directory) and
    read back for the next. Rerunning with the same `out_dir` resumes after the completed stages.
    """
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = child_path(out_dir, name)
        if not matching(spark, f"{stage_dir}/*/_SUCCESS"):
            attempt = len(matching(spark, f"{stage_dir}/*"))
            stage(spark, docs, sf_dir).write.parquet(f"{stage_dir}/{attempt}")
        success_marker = matching(spark, f"{stage_dir}/*/_SUCCESS")[0]
        docs = spark.read.parquet(success_marker.removesuffix("/_SUCCESS"))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument("data_folder")
    parser.add_argument("output_folder")
    args = parser.parse_args()
    tokens = run(build_session(), args.data_folder, args.output_folder)
    tokens.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()


if __name__ == "__main__":
    main()
