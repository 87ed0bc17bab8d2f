"""Per-group selections and totals that use map-side aggregation to handle skewed groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, row_number, struct

from fundloom.functions.names import column, quoted
from fundloom.operators.joins import join_null_safe
from fundloom.operators.ordering import with_row_index
from fundloom.session import materialize

# Up to this rank, Spark limits each group before the shuffle (spark.sql.optimizer.windowGroupLimitThreshold).
WINDOW_TOP_N_LIMIT = 1000


def get_latest_rows(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row of each group according to `order_by`. Null keys form their own group."""
    row_struct = struct(*map(quoted, df.columns))
    return (
        df.groupBy(*map(quoted, group_cols))
        .agg(max_by(row_struct, struct(*order_by)).alias("_row"))
        .select("_row.*")
    )


def get_top_n_rows(
    df: DataFrame,
    rank_col: str,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based rank in `rank_col`."""
    if n > WINDOW_TOP_N_LIMIT:
        top_rows = with_row_index(df, rank_col, group_cols, order_by).filter(
            col(rank_col) < n
        )
        return top_rows.withColumn(rank_col, (col(rank_col) + 1).cast("int"))
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= n)


def with_group_total(
    df: DataFrame, output_col: str, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Add the group's sum of `value_col` to each row, e.g. to compute the row's share of the total."""
    return join_null_safe(
        df, df.groupBy(*group_cols).agg(F.sum(value_col).alias(output_col)), group_cols
    )


def find_first_of_duplicates(
    df: DataFrame, output_col: str, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return the minimum `order_col` for each key that occurs more than once.

    The result is tiny for clean data. It is materialized so that a join knows its size before shuffling all rows.
    """
    occurrences = df.groupBy(*map(quoted, keys)).agg(
        F.min(order_col).alias(output_col), count("*").alias("_count")
    )
    return materialize(occurrences.filter(col("_count") > 1).drop("_count"))


def flag_duplicates(
    df: DataFrame, flag_col: str, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Flag all but the first row for each key. Null keys compare equal; `order_col` must be unique per key."""
    joined = join_null_safe(
        df, find_first_of_duplicates(df, flag_col, keys, order_col), keys, "left"
    )
    return joined.withColumn(
        flag_col, coalesce(col(order_col) > column(flag_col), lit(False))
    )
