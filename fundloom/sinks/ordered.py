"""Globally sorted Parquet output for consumers that read it sequentially."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col
from pyspark.sql.types import StructType

from fundloom import storage
from fundloom.operators.joins import join_null_safe


def write_sorted(df: DataFrame, path: str, sort_keys: Sequence[str]) -> None:
    """Write Parquet files that, when read in name order, are sorted by `sort_keys` ascending with nulls last."""

    def write_parts(staging_dir: str) -> None:
        df.orderBy(*map(asc_nulls_last, sort_keys)).write.parquet(staging_dir)
        storage.pad_part_numbers(df.sparkSession, staging_dir)

    storage.publish(df.sparkSession, path, write_parts)


def read_sorted(
    spark: SparkSession, path: str, schema: StructType, index_column: str
) -> DataFrame:
    """Read files written by `write_sorted`, adding each row's 0-based index across all files as `index_column`."""
    metadata_exprs = ("_metadata.file_name AS _file", "_metadata.row_index AS _row")
    df = spark.read.schema(schema).parquet(path).selectExpr("*", *metadata_exprs)
    # The unpartitioned window is cheap because it processes only one row per file.
    file_offset = F.sum("count").over(Window.orderBy("_file")) - col("count")
    offsets_df = (
        df.groupBy("_file").count().select("_file", file_offset.alias("_offset"))
    )
    return join_null_safe(df, offsets_df, ["_file"]).select(
        *schema.names, (col("_offset") + col("_row")).alias(index_column)
    )
