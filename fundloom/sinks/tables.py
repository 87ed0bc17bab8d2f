"""Parquet tables with atomic, idempotent writes that are safe to retry after a failure.

A table is a directory of numbered, immutable commits. Each commit has a label that acts as an idempotency key: a write
whose label is already committed is skipped. Earlier versions remain readable. Concurrent writers are not supported.
"""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, StructType

from fundloom import storage
from fundloom.operators.columns import conform_to_schema, union_by_name
from fundloom.session import batched_file_listing

PREVIOUS_PARTITIONS_FILE = "_earlier_partitions.json"
COMMIT_NAME_PATTERN = re.compile(r"commit=(\d+)-(append|replace)-([\w.-]+)")


def publish_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Atomically write `rows` to a plain Parquet directory and return a DataFrame that reads them back."""
    spark = rows.sparkSession
    output_df = rows.hint("rebalance", *partition_by) if partition_by else rows
    storage.publish(spark, path, output_df.write.partitionBy(*partition_by).parquet)
    return (
        spark.read.schema(rows.schema)
        .parquet(storage.literal_path(path))
        .select(rows.columns)
    )


class Commit(NamedTuple):
    version: int
    kind: str
    label: str
    path: str


def list_commits(spark: SparkSession, path: str) -> list[Commit]:
    """Return the commits of the table at `path`, oldest first."""
    matches = filter(
        None, map(COMMIT_NAME_PATTERN.fullmatch, storage.names(spark, path))
    )
    return [
        Commit(int(match[1]), match[2], match[3], f"{path}/{match[0]}")
        for match in matches
    ]


def is_committed(spark: SparkSession, path: str, label: str) -> bool:
    return any(commit.label == label for commit in list_commits(spark, path))


def _commit(
    spark: SparkSession,
    path: str,
    kind: str,
    label: str,
    write_fn: Callable[[str], None],
) -> None:
    commits = list_commits(spark, path)
    commit_name = (
        f"commit={commits[-1].version + 1 if commits else 1:010d}-{kind}-{label}"
    )
    if not COMMIT_NAME_PATTERN.fullmatch(commit_name):
        raise ValueError(
            f"The label {label!r} may only hold letters, digits, '_', '.' and '-'"
        )
    if all(commit.label != label for commit in commits):
        storage.publish_once(spark, f"{path}/{commit_name}", write_fn)


def _to_struct_type(schema: StructType | str) -> StructType:
    return DataType.fromDDL(schema) if isinstance(schema, str) else schema


@dataclass(frozen=True)
class StoredTable:
    """A table that supports appends and full overwrites. Input columns are matched to its `schema` by name."""

    path: str
    schema: StructType | str

    @classmethod
    def starting_with(cls, path: str, rows: DataFrame) -> "StoredTable":
        """Return the table at `path`, seeding it with `rows` unless it has already been seeded."""
        table = cls(path, rows.schema)
        table.replace(rows, "opening")
        return table

    def definition(self, spark: SparkSession) -> StructType:
        return _to_struct_type(self.schema)

    def append(self, rows: DataFrame, label: str) -> None:
        self._store(rows, "append", label)

    def replace(self, rows: DataFrame, label: str) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        self._store(rows, "replace", label)

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of `version`."""
        commit_paths = [
            storage.literal_path(commit.path)
            for commit in self.live_commits(spark, version)
        ]
        return spark.read.schema(self.schema).parquet(*commit_paths)

    def live_commits(
        self, spark: SparkSession, version: int | None = None
    ) -> list[Commit]:
        """Return the commits that make up a version: the last overwrite and all subsequent appends."""
        commits = [
            commit
            for commit in list_commits(spark, self.path)
            if version is None or commit.version <= version
        ]
        start = max(
            (i for i, commit in enumerate(commits) if commit.kind == "replace"),
            default=0,
        )
        return commits[start:]

    def _store(self, rows: DataFrame, kind: str, label: str) -> None:
        _commit(
            rows.sparkSession,
            self.path,
            kind,
            label,
            conform_to_schema(rows, _to_struct_type(self.schema)).write.parquet,
        )


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table with one row per key, where upsert cost scales with batch size rather than table size.

    `merge` reduces its input to one row per key and must accept its own output. Batches are appended as delta commits.
    Every `check_every` batches, the table is compacted if the deltas total at least half the size of the base commit.
    """

    stored: StoredTable
    merge: Callable[[DataFrame], DataFrame]
    check_every: int = 10

    def upsert(self, updates_df: DataFrame, label: str) -> None:
        spark = updates_df.sparkSession
        self.stored.append(self.merge(updates_df), label)
        base, *deltas = self.stored.live_commits(spark)
        is_check_due = deltas and len(deltas) % self.check_every == 0
        if is_check_due and 2 * sum(
            storage.size(spark, delta.path) for delta in deltas
        ) >= storage.size(spark, base.path):
            self.stored.replace(self.read(spark), f"{label}-merged")

    def read(self, spark: SparkSession) -> DataFrame:
        commits = self.stored.live_commits(spark)
        df = self.stored.read(spark, commits[-1].version if commits else 0)
        return self.merge(df) if len(commits) > 1 else df


@dataclass(frozen=True)
class PartitionedTable:
    """A table with dynamic partition overwrite: a commit replaces whole partitions without reading or writing others."""

    path: str
    schema: StructType | str
    partition_column: str

    def definition(self, spark: SparkSession) -> StructType:
        return _to_struct_type(self.schema)

    def replace_partitions(
        self, rows: DataFrame, label: str, also: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions present in `rows`, and truncate those that appear only in `also`."""
        output_df = conform_to_schema(rows, _to_struct_type(self.schema)).withColumn(
            "_is_row", lit(True)
        )
        if also is not None:
            markers_df = also.select(self.partition_column, lit(False).alias("_is_row"))
            # Rebalance to avoid a separate file per marker while still splitting partitions too large for one task.
            output_df = union_by_name([output_df, markers_df]).hint(
                "rebalance", self.partition_column
            )
        spark = rows.sparkSession

        def write_commit(staging_path: str) -> None:
            output_df.write.partitionBy(self.partition_column).parquet(staging_path)
            storage.write_text(
                spark,
                f"{staging_path}/{PREVIOUS_PARTITIONS_FILE}",
                json.dumps(self._homes(spark)),
            )

        _commit(spark, self.path, "replace", label, write_commit)

    def read(self, spark: SparkSession) -> DataFrame:
        schema = _to_struct_type(self.schema)
        partition_paths = [
            storage.literal_path(f"{self.path}/{commit}/{partition}")
            for partition, commit in self._homes(spark).items()
        ]
        if not partition_paths:
            return spark.read.schema(schema).parquet()
        reader = spark.read.schema(
            StructType(list(schema)).add("_is_row", "boolean")
        ).option("basePath", self.path)
        with batched_file_listing(spark):
            return (
                reader.parquet(*partition_paths).filter("_is_row").select(schema.names)
            )

    def _homes(self, spark: SparkSession) -> dict[str, str]:
        """Map each partition to its latest commit. Every commit stores the previous mapping, so only the last is read."""
        commits = list_commits(spark, self.path)
        if not commits:
            return {}
        latest_path = commits[-1].path
        previous_partitions = json.loads(
            storage.read_bytes(spark, f"{latest_path}/{PREVIOUS_PARTITIONS_FILE}")
        )
        return previous_partitions | dict.fromkeys(
            storage.names(spark, latest_path), storage.split(latest_path)[1]
        )
