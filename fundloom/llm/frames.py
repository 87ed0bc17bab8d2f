"""DataFrame helpers shared by the corpus operators: row identity, sampling and intermediate table cleanup."""

from collections.abc import Callable
from contextvars import copy_context
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from fundloom.functions.names import quoted
from fundloom.operators.groups import get_latest_rows
from fundloom.operators.ordering import RunningAggregate, running
from fundloom.session import intermediate_scope, materialize, settings

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def self_contained(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result in shared storage and clean up all intermediate data.

    Each step ends in a materialized table, which serves as a checkpoint if an executor is lost. Shuffle files can
    therefore be deleted as soon as their step finishes, and intermediate tables once the result is materialized.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        spark = df.sparkSession
        caller_context = copy_context()
        with intermediate_scope(spark), settings(spark, SHUFFLE_CLEANUP_CONF):
            return caller_context.run(materialize, operator(df, *args, **kwargs))

    return wrapper


def deduplicate_by_key(df: DataFrame, key: str, order_column: str) -> DataFrame:
    """Deduplicate on `key`, keeping the row with the greatest `order_column`. Rows with a null key are all kept.

    In the expected case where keys are unique, only the key column is read and full rows are not shuffled.
    """
    duplicate_keys = (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .count()
        .filter(col("count") > 1)
        .select(key)
    )
    if duplicate_keys.count() == 0:
        return df
    duplicate_keys = materialize(duplicate_keys)
    order_by = [order_column, to_json(struct(*map(quoted, df.columns)))]
    deduplicated_df = get_latest_rows(
        df.join(duplicate_keys, key, "left_semi"), [key], order_by
    )
    return (
        df.join(duplicate_keys, key, "left_anti")
        .unionByName(deduplicated_df)
        .select(*map(quoted, df.columns))
    )


def get_texts_by_id(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and `text`, deduplicated by id. Rows with a null id are dropped."""
    texts = documents.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    return deduplicate_by_key(texts, "doc_id", "text")


def is_in_hash_sample(
    key: Column | str, sample_size: int, population_size: Column | int
) -> Column:
    """Return a predicate that deterministically samples about `sample_size` of `population_size` rows by key hash."""
    return pmod(xxhash64(key), greatest(lit(population_size), lit(1))) < sample_size


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_file_order_index(df: DataFrame, index_column: str) -> DataFrame:
    """Add a zero-based row index in Parquet file order, regardless of scan order. Only row counts are shuffled.

    If `df` is not read directly from files, its rows are indexed in partition order.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        file_path = metadata["file_path"]
        row_index = metadata["row_index"]
    except AnalysisException:
        return with_file_order_index(materialize(df, bulk=True), index_column)
    file_counts = df.groupBy(file_path.alias("file")).count()
    # Sort by path length first: Spark zero-pads part numbers to only five digits, so a longer name is a later part.
    file_counts = running(
        file_counts,
        [],
        [length("file"), "file"],
        {"reached": RunningAggregate(F.sum, col("count"))},
    )
    join_key = get_unused_column_name(df, "file")
    offset_column = get_unused_column_name(df, "first")
    file_offsets = materialize(
        file_counts.select(
            xxhash64("file").alias(join_key),
            (col("reached") - col("count")).alias(offset_column),
        )
    )
    indexed_df = df.withColumns(
        {index_column: row_index, join_key: xxhash64(file_path)}
    ).join(file_offsets, join_key)
    return indexed_df.withColumn(
        index_column, col(index_column) + col(offset_column)
    ).drop(join_key, offset_column)
