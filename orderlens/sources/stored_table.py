"""Versioned Parquet tables with atomic writes.

Each write goes to a new version folder inside the table and is committed only once its success
marker exists. Readers therefore see the last committed state, and writes with a batch ID are
idempotent. A table supports one writer at a time.

The table's folder is listed once. After that, version folders are looked up individually, so a
long-running job's cost per batch does not grow with the number of earlier versions.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from orderlens.plans.joins import join_null_safe
from orderlens.plans.ranking import top_k_per_group
from orderlens.sources.paths import child_path, create_empty_file, matching

MAX_DELTAS = 8

_FINISHED_COMMIT_PATTERN = re.compile(
    r"(.*/(full|delta|tier(\d+)-since(\d+))(?:-batch(\d+))?)/_SUCCESS"
)
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class Commit(NamedTuple):
    """A completed write that covers all versions from `since` through `version`.

    It is a full snapshot if `since` is 0. Otherwise it is a delta, holding the rows of one append
    or of several appends that have been compacted `tier` times.
    """

    version: int
    since: int
    tier: int
    batch: int | None
    path: str


class StoredTable:
    """A versioned table, stored as `name` under `folder`, that supports overwrites and appends.

    Once a tier has `max_deltas` deltas, they are compacted into one delta of the next tier, so read
    and write amplification grow only logarithmically. With `sorted_by`, each file holds a range of
    that column, which enables data skipping for filters on it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        max_deltas: int = MAX_DELTAS,
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.path = child_path(folder, name)
        self.max_deltas = max_deltas
        self.sorted_by = sorted_by
        self._last_started: int | None = None
        self._finished: dict[int, Commit] = {}
        self._schemas: dict[int, StructType] = {}

    def history(self, version: int | None = None) -> Iterator[Commit]:
        """Iterate lazily over the commits up to `version`, newest first."""
        max_version = self._newest_started() if version is None else version
        return filter(None, map(self._commit, range(max_version, 0, -1)))

    def live_commits(self, version: int | None = None) -> list[Commit]:
        """Return the commits that make up a version, oldest first."""
        commits = []
        while commit := next(self.history(version), None):
            commits.append(commit)
            version = commit.since - 1
        if not commits:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        return commits[::-1]

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return any(self.history())

    def last_batch(self) -> int | None:
        """Return the highest committed batch ID. Batch IDs increase monotonically."""
        return next((c.batch for c in self.history() if c.batch is not None), None)

    def has_batch(self, batch: int) -> bool:
        """Return whether `batch` has already been committed."""
        last_batch = self.last_batch()
        return last_batch is not None and batch <= last_batch

    def replace(
        self,
        df: DataFrame,
        batch: int | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself.

        `check` validates the written rows before the commit. If it raises, the table is unchanged.
        """
        self._write(df, "full", batch, check)

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append `df` to the table, compacting deltas as needed."""
        self._write(df, "delta", batch)
        while len(deltas := self._newest_tier()) >= self.max_deltas:
            compacted_df = self._combine(deltas)
            kind = f"tier{deltas[0].tier + 1}-since{deltas[0].since}"
            self._write(
                compacted_df if self.sorted_by else compacted_df.hint("rebalance"), kind
            )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, which defaults to the latest."""
        return self._scan(self.live_commits(version))

    def read_batch(self, batch: int) -> DataFrame:
        """Read the table as of `batch`."""
        commits = (
            c for c in self.history() if c.batch is not None and c.batch <= batch
        )
        return self.read(next((commit.version for commit in commits), 0))

    def superseded_folders(self) -> list[str]:
        """Return the folders the current version no longer reads, for a retention job to expire."""
        live = self.live_commits()
        return [
            commit.path
            for commit in self.history(live[-1].version)
            if commit not in live
        ]

    def _write(
        self,
        df: DataFrame,
        kind: str,
        batch: int | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        if batch is not None and self.has_batch(batch):
            return
        # Version numbers of uncommitted writes are not reused, so nothing is ever overwritten.
        version = self._newest_started() + 1
        path = f"{self._folder(version)}/{kind}" + (
            "" if batch is None else f"-batch{batch}"
        )
        if self.sorted_by:
            df = df.orderBy(self.sorted_by)
        df.write.option(_SUCCESS_MARKER_SETTING, check is None).parquet(path)
        self._schemas[version] = df.schema
        if check:
            check(self.spark.read.schema(df.schema).parquet(path))
            create_empty_file(self.spark, f"{path}/_SUCCESS")

    def _folder(self, version: int) -> str:
        return f"{self.path}/{version:08d}"

    def _newest_started(self) -> int:
        if self._last_started is None:
            folders = matching(self.spark, f"{self.path}/{'[0-9]' * 8}")
            self._last_started = int(folders[-1][-8:]) if folders else 0
        while matching(self.spark, self._folder(self._last_started + 1)):
            self._last_started += 1
        return self._last_started

    def _commit(self, version: int) -> Commit | None:
        if version not in self._finished:
            markers = matching(self.spark, f"{self._folder(version)}/*/_SUCCESS")
            for marker in filter(
                None, map(_FINISHED_COMMIT_PATTERN.fullmatch, markers)
            ):
                path, kind, tier, since, batch = marker.groups()
                since = 0 if kind == "full" else int(since or version)
                batch = int(batch) if batch else None
                self._finished[version] = Commit(
                    version, since, int(tier or 0), batch, path
                )
        return self._finished.get(version)

    def _newest_tier(self) -> list[Commit]:
        """Return the latest consecutive deltas that share a tier, excluding the base commit."""
        deltas = self.live_commits()[:0:-1]
        return list(takewhile(lambda commit: commit.tier == deltas[0].tier, deltas))[
            ::-1
        ]

    def _combine(self, deltas: Sequence[Commit]) -> DataFrame:
        """Merge `deltas` into a single DataFrame."""
        return self._scan(deltas)

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        # A cached schema avoids the Spark job that would infer it from the files.
        schema = self._schemas.get(commits[-1].version)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*(commit.path for commit in commits))


class KeyedTable(StoredTable):
    """A merge-on-read table in which a new row replaces all older rows with the same key.

    An upsert writes only the changed rows, regardless of the table's size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        keys: Sequence[str],
        max_deltas: int = MAX_DELTAS,
    ):
        super().__init__(spark, folder, name, max_deltas)
        self.keys = list(keys)

    def upsert(self, df: DataFrame, batch: int | None = None) -> None:
        """Insert or replace rows by key. `df` must contain one row per key."""
        self.append(df, batch)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, which defaults to the latest."""
        base_commit, *deltas = self.live_commits(version)
        if not deltas:
            return self._scan([base_commit])
        changed_df = self._combine(deltas)
        unchanged_df = join_null_safe(
            self._scan([base_commit]), changed_df, self.keys, "left_anti"
        )
        return unchanged_df.unionByName(changed_df)

    def upserted(self, after: int, up_to: int) -> DataFrame:
        """Return the latest row for each key upserted in the version range (`after`, `up_to`]."""
        commits = takewhile(lambda commit: commit.version > after, self.history(up_to))
        deltas = [commit for commit in commits if commit.since == commit.version]
        return self._combine(deltas) if deltas else self.read(up_to).limit(0)

    def _combine(self, deltas: Sequence[Commit]) -> DataFrame:
        if len(deltas) == 1:
            return self._scan(deltas)
        # Version numbers are zero-padded, so paths sort in version order.
        df = self._scan(deltas).withColumn("_path", col("_metadata.file_path"))
        return top_k_per_group(df, self.keys, [desc("_path")], 1).drop(
            "_path", "position"
        )
