"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlens.plans.literals import create_literal_df

SCHEMAS = {
    "documents": "doc_id long, text string",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int",
}
SYLLABLES = (
    "ba",
    "che",
    "di",
    "fö",
    "gu",
    "ki",
    "lé",
    "mo",
    "nu",
    "pra",
    "sti",
    "to",
    "vo",
    "za",
)


def words(seed: object, count: int) -> list[str]:
    """Generate `count` synthetic words deterministically from `seed`."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(seed: object, count: int = 60) -> str:
    """Generate a single line of `count` synthetic words, split into ten-word sentences."""
    all_words = words(seed, count)
    sentences = (
        " ".join(all_words[start : start + 10]) for start in range(0, count, 10)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def junk(seed: int, count: int = 60) -> str:
    """Generate low-quality text with one of four defects, selected by `seed`."""
    base_words = words(("junk", seed), count)
    return [
        " | ".join(base_words),
        "### ".join(base_words),
        "!! ".join(base_words).upper(),
        " ".join(word for word in base_words[: count // 10] for _ in range(10)),
    ][seed % 4]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n",
    "word",
    "\x00",
    "naïve 🥝 ǅ İstanbul ß\u00a0no-break\u2028line 日本語。",
    "x" * 60_000,
    generate_prose("very long", 40_000),
]


def table(spark: SparkSession, table_name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from `rows` using the schema of `table_name`."""
    return create_literal_df(spark, rows, SCHEMAS[table_name]).repartition(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "documents", enumerate(texts))


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns, each set to the literal ``mine``."""
    return df.withColumns({name: lit("mine") for name in column_names})


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
