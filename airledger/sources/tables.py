"""Parquet output tables with atomic commits, so an interrupted job never leaves a partial write.

Spark writes each change to a staging directory, which is then committed with a single rename:

    <table>/commit=<number>.<mode>.<token>/[<partition column>=<value>/]part-*.parquet

The token is an idempotency key for a unit of work, such as a micro-batch, so a retry writes nothing.
Commits are never modified or deleted: readers keep a consistent snapshot during writes, and `superseded`
lists the directories that retention may delete. A table supports one writer at a time.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple, Self
from uuid import NAMESPACE_URL, uuid4, uuid5

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, unix_date
from pyspark.sql.types import StructType

from airledger.session import apply_required_settings
from airledger.sources.files import HadoopDirectory, ProgressLog
from airledger.sources.inputs import create_empty_df
from airledger.sources.scratch import cached, new_scratch_path

APPEND = "append"
REPLACE = "replace"
REPLACE_PARTITIONS = "partitions"
FOLD = "fold"
KEY_RANGE = "key_range"
_LAYOUT_FILE = "_layout.json"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

Validator = Callable[[DataFrame], None]
# A date as days since the epoch, or None. A faulty device clock can report years outside the `datetime.date` range.
Day = int | None


class TableError(RuntimeError):
    """Raised when a table is missing or incompatible with the requested operation."""


class Commit(NamedTuple):
    """Metadata for a single table write, encoded in its directory name."""

    number: int
    mode: str
    token: str

    @property
    def folder(self) -> str:
        return f"commit={self.number:010d}.{self.mode}.{self.token}"

    @classmethod
    def of_folder(cls, name: str) -> Self:
        number, mode, token = name.removeprefix("commit=").split(".", 2)
        return cls(int(number), mode, token)


class Table:
    """A table with a fixed schema, optionally partitioned by a date or integer column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._folder = HadoopDirectory(spark, path)
        self.path = self._folder.path
        self._listed: dict[Commit, list[str]] = {}

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return self._folder.exists(_LAYOUT_FILE)

    def create(self) -> Self:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._folder.write_json(_LAYOUT_FILE, self._layout())
        return self.require()

    def require(self) -> Self:
        """Raise `TableError` unless the table exists with the declared layout."""
        if not self.exists():
            raise TableError(f"there is no table at {self.path}")
        stored_layout = self._folder.read_json(_LAYOUT_FILE)
        if not self._layout().items() <= stored_layout.items():
            raise TableError(
                f"{self.path} should be {self._layout()}, but is {stored_layout}"
            )
        return self

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [
            Commit.of_folder(name)
            for name in self._folder.names()
            if name.startswith("commit=")
        ]

    def live_commits(self) -> list[Commit]:
        """Return the commits from the latest full overwrite or compaction onward."""
        commits = self.commits()
        return commits[
            max(
                (
                    i
                    for i, commit in enumerate(commits)
                    if commit.mode in (REPLACE, FOLD)
                ),
                default=0,
            ) :
        ]

    def commits_after(self, commit_number: int) -> list[Commit] | None:
        """Return the commits after `commit_number`, or None if retention has deleted any of them."""
        newer = [commit for commit in self.commits() if commit.number > commit_number]
        return (
            newer
            if not newer or newer[-1].number == commit_number + len(newer)
            else None
        )

    def last_commit_number(self) -> int:
        """Return the latest commit number (1-based), or 0 if there are no commits."""
        return max((commit.number for commit in self.commits()), default=0)

    def has(self, token: str) -> bool:
        """Return whether a commit with this token already exists."""
        return any(commit.token == token for commit in self.commits())

    def days(self, commits: Iterable[Commit] | None = None) -> set[Day]:
        """Return the non-empty date partitions of the table or the given commits, parsed from directory names."""
        commits = self.live_commits() if commits is None else commits
        return {
            _parse_partition_value(name)
            for commit in commits
            for name in self._partition_folders(commit)
        }

    def superseded(self) -> list[str]:
        """Return the paths of commits that no longer contain live data.

        The last unit of work is retained even after compaction, because a restarted job replays it and reads its output.
        """
        commits = self.commits()
        last_write_index = max(
            (i for i, commit in enumerate(commits) if commit.mode != FOLD), default=0
        )
        live_dirs = {folder.split("/")[0] for folder in self._live_folders()}
        return [
            f"{self.path}/{commit.folder}"
            for commit in commits[:last_write_index]
            if commit.folder not in live_dirs
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._scan(self.require()._live_folders())

    def read_days(self, days: Iterable[Day]) -> DataFrame:
        """Read the given date partitions. Other partitions are pruned before file listing."""
        selected_days = set(days)
        return self._scan(
            [
                folder
                for folder in self.require()._live_folders()
                if _parse_partition_value(folder) in selected_days
            ]
        )

    def read_commits(self, commits: Iterable[Commit]) -> DataFrame:
        """Read the rows written by the given commits."""
        return self._scan([commit.folder for commit in commits])

    def written(self, token: str) -> DataFrame:
        """Read the rows written by the first commit with this token."""
        return self.read_commits(
            [commit for commit in self.commits() if commit.token == token][:1]
        )

    def append(self, df: DataFrame, token: str) -> None:
        """Append rows to the table. Idempotent per token."""
        if not self.has(token):
            self._commit(df, APPEND, token)

    def replace(
        self, df: DataFrame, token: str = "all", check: Validator | None = None
    ) -> Self:
        """Overwrite the whole table. `check` validates the staged rows and may raise to abort the commit."""
        self._commit(df, REPLACE, token, check)
        return self

    def replace_days(
        self, df: DataFrame, token: str, check: Validator | None = None
    ) -> None:
        """Overwrite only the date partitions present in `df`. Idempotent per token."""
        if not self.has(token):
            self._commit(df, REPLACE_PARTITIONS, token, check)

    def fold(self) -> int:
        """Compact the table into a single commit of large files and return the number of commits superseded.

        The new commit reuses the latest token, because some jobs track their progress in it.
        """
        commits = self.require().live_commits()
        if len(commits) <= 1:
            return 0
        self._commit(
            self.read() if self.partition_by else self.read().hint("rebalance"),
            FOLD,
            commits[-1].token,
        )
        return len(commits)

    def _layout(self) -> dict:
        return {"schema": self.schema.simpleString(), "partition_by": self.partition_by}

    def _partition_folders(self, commit: Commit) -> list[str]:
        """List a commit's partition directories. Commits are immutable, so listings are cached for long-running jobs."""
        if commit not in self._listed:
            names = self._folder.names(commit.folder)
            self._listed[commit] = [
                name for name in names if name.startswith(f"{self.partition_by}=")
            ]
        return self._listed[commit]

    def _live_folders(self) -> list[str]:
        if not self.partition_by:
            return [commit.folder for commit in self.live_commits()]
        folders_by_partition: dict[str, list[str]] = {}
        for commit in self.live_commits():
            for partition in self._partition_folders(commit):
                if commit.mode != APPEND:
                    folders_by_partition.pop(partition, None)
                folders_by_partition.setdefault(partition, []).append(
                    f"{commit.folder}/{partition}"
                )
        return [
            folder for folders in folders_by_partition.values() for folder in folders
        ]

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        ).selectExpr(*self.schema.names)

    def _commit(
        self, df: DataFrame, mode: str, token: str, check: Validator | None = None
    ) -> None:
        df = df.selectExpr(*self.schema.names)
        if df.schema.simpleString() != self.schema.simpleString():
            raise TableError(
                f"{self.path} takes {self.schema.simpleString()}, not {df.schema.simpleString()}"
            )
        self.create()
        apply_required_settings(df.sparkSession)
        staging_dir = f"_staging/{uuid4().hex}"
        if self.partition_by:
            # Rebalance to write one file per small partition and split large partitions across tasks.
            writer = df.hint("rebalance", self.partition_by).write.partitionBy(
                self.partition_by
            )
        else:
            writer = df.write
        writer.parquet(f"{self.path}/{staging_dir}")
        if check:
            check(
                self.spark.read.schema(self.schema).parquet(
                    f"{self.path}/{staging_dir}"
                )
            )
        self._folder.rename(
            staging_dir, Commit(self.last_commit_number() + 1, mode, token).folder
        )


class UpsertTable(Table):
    """A table with one row per key, partitioned by key range. An upsert rewrites only the affected partitions.

    `merge` reduces each key's rows to one, and `key_range` computes a row's range number. Range numbers are taken
    modulo `MAX_RANGES`, which caps the partition count regardless of the key distribution.
    """

    MAX_RANGES = 4096

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        key_range: Column,
    ):
        super().__init__(
            spark, path, f"{schema}, {KEY_RANGE} int", partition_by=KEY_RANGE
        )
        self._merge = merge
        self._key_range = pmod(key_range, lit(self.MAX_RANGES)).cast("int")

    def upsert(self, df: DataFrame, token: str) -> None:
        """Merge rows into the table. Idempotent per token."""
        if self.has(token):
            return
        data_columns = self.schema.names[:-1]
        updates_df = self._merge(df.selectExpr(*data_columns)).selectExpr(*data_columns)
        if not (folders := self._live_folders()):
            self._commit(updates_df, REPLACE_PARTITIONS, token)
            return
        with cached(updates_df):
            affected_ranges = {
                range_id
                for (range_id,) in updates_df.select(self._key_range)
                .distinct()
                .collect()
            }
            existing_df = self._scan(
                [
                    folder
                    for folder in folders
                    if _parse_partition_value(folder) in affected_ranges
                ]
            )
            self._commit(
                self._merge(existing_df.union(updates_df)), REPLACE_PARTITIONS, token
            )

    def _layout(self) -> dict:
        return super()._layout() | {"upserted": True}

    def _scan(self, folders: list[str]) -> DataFrame:
        return super()._scan(folders).drop(KEY_RANGE)

    def _commit(
        self, df: DataFrame, mode: str, token: str, check: Validator | None = None
    ) -> None:
        super()._commit(df.withColumn(KEY_RANGE, self._key_range), mode, token, check)


def open_table(spark: SparkSession, path: str) -> Table:
    """Open the table at `path` using its stored schema."""
    folder = HadoopDirectory(spark, path)
    if not folder.exists(_LAYOUT_FILE):
        raise TableError(f"there is no table at {path}")
    layout = folder.read_json(_LAYOUT_FILE)
    return Table(spark, path, layout["schema"], layout["partition_by"]).require()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the table at `path`."""
    return open_table(spark, path).read()


def read_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in `schema` from a table or from plain Parquet files."""
    is_table = HadoopDirectory(spark, path).exists(_LAYOUT_FILE)
    df = (
        read_table(spark, path)
        if is_table
        else spark.read.schema(schema).parquet(str(path))
    )
    return df.select(*StructType.fromDDL(schema).names)


def resolve_stream_path(spark: SparkSession, path: str, checkpoint_path: str) -> str:
    """Return the path to stream from: `path` for plain files, or a glob for a table snapshot and later appends.

    A new stream starts from the current snapshot and records its starting commit under `checkpoint_path`. Later
    non-append commits, such as compactions, are skipped because they rewrite rows the stream already receives.
    """
    folder = HadoopDirectory(spark, path)
    if not folder.exists(_LAYOUT_FILE):
        return folder.path
    layout = folder.read_json(_LAYOUT_FILE)
    if layout.get("upserted"):
        raise TableError(
            f"the rows of {path} are overwritten, so a stream cannot follow them"
        )
    start_log = ProgressLog(
        spark,
        f"{checkpoint_path}/followed/{uuid5(NAMESPACE_URL, folder.address()).hex}",
    )
    if not start_log.last():
        live_commits = Table(spark, path, layout["schema"]).live_commits()
        is_new_stream = not HadoopDirectory(spark, checkpoint_path).names("offsets")
        start_log.add(
            {"commit": live_commits[0].number if live_commits and is_new_stream else 1}
        )
    digits = f"{start_log.last()['commit']:010d}"
    later_number_globs = (
        f"{digits[:i]}[{int(digit) + 1}-9]*"
        for i, digit in enumerate(digits)
        if digit != "9"
    )
    patterns = [
        f"commit={digits}.*",
        *(f"commit={number_glob}.{APPEND}.*" for number_glob in later_number_globs),
    ]
    return f"{folder.path}/{{{','.join(patterns)}}}"


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` and return the stored rows."""
    return Table(df.sparkSession, path, df.schema.toDDL()).replace(df).read()


def stage_by_date(df: DataFrame, date_col: Column) -> Table:
    """Stage rows in the shared scratch directory, partitioned so that a job can process one date at a time."""
    spark = df.sparkSession
    dated_df = df.withColumn("batch_date", date_col)
    return Table(
        spark,
        new_scratch_path(spark, "batches"),
        dated_df.schema.toDDL(),
        partition_by="batch_date",
    ).replace(dated_df)


def collect_distinct_days(df: DataFrame, column: str) -> set[Day]:
    """Collect a column's distinct dates as epoch days. The result is bounded by the date range, not the row count."""
    return {day for (day,) in df.select(unix_date(column)).distinct().collect()}


def _parse_partition_value(folder: str) -> int | None:
    value = folder.rpartition("=")[2]
    if value.isdigit():
        return int(value)
    return (
        None
        if value == _NULL_PARTITION_VALUE
        else int(np.datetime64(value, "D").astype(int))
    )
