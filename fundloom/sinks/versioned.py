"""A store for multiple outputs that retains every delivery as a numbered version of its output."""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.types import DataType

from fundloom.functions.dates import format_timestamp
from fundloom.operators.columns import union_by_name
from fundloom.operators.joins import join_null_safe
from fundloom.operators.ordering import with_row_index
from fundloom.session import materialize
from fundloom.sinks.tables import StoredTable

VERSION_STAMP_FORMAT = "yyyy-MM-dd_HH-mm-ss"
VERSION_SCHEMA = "output string, version int, source string, version_stamp string"
VERSION_KEY = ["output", "version"]


@dataclass(frozen=True)
class VersionedOutputs:
    """Versioned outputs that share a `schema`. Version metadata is committed with the data, so the two stay consistent."""

    path: str
    schema: str

    def deliver(self, deliveries_df: DataFrame, records_df: DataFrame) -> None:
        """Add a version for each delivery (`output`, `source`, `last_modified`) whose source is not stored yet.

        An output's new versions are numbered by `last_modified`, then `source`. `records_df` needs a `source` column.
        """
        versions_df = self._versions(records_df.sparkSession)
        new_deliveries_df = deliveries_df.join(
            versions_df, ["output", "source"], "left_anti"
        )
        indexed_df = with_row_index(
            new_deliveries_df, "place", ["output"], ["last_modified", "source"]
        )
        new_versions_df = materialize(
            join_null_safe(
                indexed_df, _get_latest_versions(versions_df), ["output"], "left"
            ).select(
                "output",
                (zeroifnull("newest") + col("place") + 1).cast("int").alias("version"),
                "source",
                format_timestamp(col("last_modified"), VERSION_STAMP_FORMAT).alias(
                    "version_stamp"
                ),
            )
        )
        new_records_df = records_df.join(
            new_versions_df.drop("version_stamp"), "source"
        ).drop("source")
        self._table.append(
            union_by_name([new_versions_df, new_records_df]), uuid.uuid4().hex
        )

    def versions(self, spark: SparkSession) -> DataFrame:
        """Return one row per version, including empty versions. `is_current` flags the latest for each output."""
        versions_df = self._versions(spark)
        is_current = (col("version") == col("newest")).alias("is_current")
        return join_null_safe(
            versions_df, _get_latest_versions(versions_df), ["output"]
        ).select(*versions_df.columns, is_current)

    def read(
        self, spark: SparkSession, version_filter: Column | str = "is_current"
    ) -> DataFrame:
        """Read the rows of the versions that match a predicate on `versions()`, such as `version = 3`."""
        return join_null_safe(
            self.history(spark),
            self.versions(spark).filter(version_filter),
            VERSION_KEY,
            "left_semi",
        )

    def history(self, spark: SparkSession) -> DataFrame:
        """Return the rows of all versions, with their `output` and `version`."""
        data_cols = DataType.fromDDL(self.schema).names
        return (
            self._table.read(spark)
            .filter(col("source").isNull())
            .select(*VERSION_KEY, *data_cols)
        )

    @property
    def _table(self) -> StoredTable:
        return StoredTable(self.path, f"{VERSION_SCHEMA}, {self.schema}")

    def _versions(self, spark: SparkSession) -> DataFrame:
        return (
            self._table.read(spark)
            .dropna(subset="source")
            .select(*VERSION_KEY, "source", "version_stamp")
        )


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    return versions_df.groupBy("output").agg(F.max("version").alias("newest"))
