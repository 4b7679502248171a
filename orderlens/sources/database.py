"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import zeroifnull
from pyspark.sql.types import IntegralType

from orderlens.model import OrderBook
from orderlens.plans.lineage import new_scratch_path, spool
from orderlens.sources.export_layout import as_order_book

URL_SETTING = "spark.orderlens.database.url"
URL_VARIABLE = "ORDERLENS_DATABASE_URL"
CONNECTIONS_SETTING = "spark.orderlens.database.connections"
DEFAULT_CONNECTIONS = 8
EMBEDDED_CONNECTIONS = 4
JDBC_BATCH_SIZE = 10_000
MAX_WRITE_ATTEMPTS = 3


def is_jdbc_url(location: str) -> bool:
    """Return whether `location` is a JDBC URL rather than a folder."""
    return str(location).startswith("jdbc:")


@dataclass(frozen=True)
class Database:
    """A database that Spark reads and writes over at most `connections` connections per table."""

    spark: SparkSession
    url: str = field(repr=False)
    connections: int = DEFAULT_CONNECTIONS

    @classmethod
    def from_config(cls, spark: SparkSession, allow_embedded: bool = False) -> Database:
        """Create a `Database` from the JDBC URL in the Spark config or the environment.

        With `allow_embedded`, a local-mode session with no URL falls back to a new embedded
        database, provided its scratch folder is on local disk. A cluster must configure a URL
        because executors in other processes cannot reach an embedded database.
        """
        url = spark.conf.get(URL_SETTING, None) or os.environ.get(URL_VARIABLE)
        is_local_mode = spark.sparkContext.master.split("[")[0] == "local"
        if not url and allow_embedded and is_local_mode:
            scratch_uri = urlparse(new_scratch_path(spark, "database"))
            if scratch_uri.scheme in ("", "file"):
                return cls(
                    spark,
                    f"jdbc:derby:{scratch_uri.path};create=true",
                    EMBEDDED_CONNECTIONS,
                )
        if not url:
            raise ValueError(
                f"Set {URL_SETTING} or {URL_VARIABLE} to the database's JDBC address"
            )
        return cls.at(spark, url)

    @classmethod
    def at(cls, spark: SparkSession, url: str) -> Database:
        """Create a `Database` for a JDBC URL, using the session's connection limit."""
        return cls(
            spark,
            url,
            int(spark.conf.get(CONNECTIONS_SETTING, str(DEFAULT_CONNECTIONS))),
        )

    def replace_table(self, name: str, df: DataFrame) -> None:
        """Drop the table if it exists and recreate it with the schema and rows of `df`.

        If an executor is lost just after a task commits, the retried task inserts duplicate rows.
        A row count check detects this, and the table is then rewritten.
        """
        writer = df.repartition(self.connections).write.option(
            "batchsize", JDBC_BATCH_SIZE
        )
        expected_count = df.count()
        for _ in range(MAX_WRITE_ATTEMPTS):
            writer.jdbc(self.url, _validate_table_name(name), mode="overwrite")
            (actual_count,) = self.query(
                f"SELECT COUNT(*) AS stored_rows FROM {name}"
            ).first()
            if actual_count == expected_count:
                return
        raise RuntimeError(
            f"{name} holds {actual_count} rows instead of {expected_count}"
        )

    def read_table(self, name: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on its first integer column if it has one."""
        reader = self._reader().option("dbtable", _validate_table_name(name))
        df = reader.load()
        partition_col = next(
            (f.name for f in df.schema if isinstance(f.dataType, IntegralType)), None
        )
        if partition_col is None:
            return df
        bounds = self.query(
            f'SELECT MIN("{partition_col}") AS low, MAX("{partition_col}") AS high FROM {name}'
        )
        low, high = bounds.select(zeroifnull("low"), zeroifnull("high")).first()
        return reader.options(
            partitionColumn=partition_col,
            lowerBound=low,
            upperBound=high,
            numPartitions=self.connections,
        ).load()

    def order_book(self) -> OrderBook:
        """Read the order book from tables in either the order book or the CSV export schema.

        Each table is fetched once, on first use, regardless of how many analyses scan it.
        """

        def fetch_table(name: str) -> DataFrame:
            return spool(self.read_table(name))

        has_export_schema = (
            "customerID" in self._reader().load(dbtable="customers").columns
        )
        return (
            as_order_book(fetch_table) if has_export_schema else OrderBook(fetch_table)
        )

    def query(self, sql: str) -> DataFrame:
        """Run SQL in the database. The result is fetched over one connection, so keep it small."""
        return self._reader().option("query", sql).load()

    def _reader(self) -> DataFrameReader:
        # Disable predicate pushdown because the database may ignore case or trailing spaces.
        return self.spark.read.format("jdbc").options(
            url=self.url,
            fetchsize=JDBC_BATCH_SIZE,
            preferTimestampNTZ=True,
            pushDownPredicate=False,
        )


def _validate_table_name(table_name: str) -> str:
    """Require plain identifiers, since table names are interpolated into SQL unquoted."""
    if not all(part.isidentifier() for part in table_name.split(".")):
        raise ValueError(f"{table_name!r} is not a plain table name")
    return table_name
