"""Approximate aggregations using mergeable sketches, whose size is independent of row count and cardinality."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14
# A KLL sketch of this size has a rank error below 0.02%, with 99% confidence.
QUANTILE_SKETCH_SIZE = 20_000


def estimate_distinct(
    df: DataFrame, group_col: str, key_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return `row_count` and an approximate distinct count per key set for each group.

    The result includes a grand total row in which `group_col` is null.
    """
    sketches = [
        hll_sketch_agg(xxhash64(*key_cols), DISTINCT_PRECISION).alias(name)
        for name, key_cols in key_sets.items()
    ]
    grouped_df = df.groupBy(group_col).agg(count("*").alias("row_count"), *sketches)
    total_df = grouped_df.agg(
        zeroifnull(F.sum("row_count")).alias("row_count"),
        *(hll_union_agg(name).alias(name) for name in key_sets),
    )
    combined_df = grouped_df.unionByName(total_df, allowMissingColumns=True)
    return combined_df.withColumns(
        {name: hll_sketch_estimate(name) for name in key_sets}
    )


def estimate_percentiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return approximate percentiles of a decimal column, with one row per group and `percentile`.

    Each estimate is an actual value from the column and is returned with the group's `value_count`. Values are
    sketched as unscaled integers because a double cannot represent 18 digits exactly.
    """
    data_type = df.schema[value_col].dataType
    scale_factor = 10**data_type.scale
    sketch = kll_sketch_agg_bigint(
        (col(value_col) * scale_factor).cast("bigint"), QUANTILE_SKETCH_SIZE
    )
    estimates = kll_sketch_get_quantile_bigint(
        sketch, lit([percentile / 100 for percentile in percentiles])
    )
    percentile_estimates = arrays_zip(
        lit(list(percentiles)).alias("percentile"), "estimate"
    )
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols)
        .agg(count("*").alias("value_count"), estimates.alias("estimate"))
        .select(*group_cols, inline(percentile_estimates), "value_count")
        .withColumn(
            value_col,
            (col("estimate").cast("decimal(19,0)") / scale_factor).cast(data_type),
        )
        .drop("estimate")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find each column's values, including null, whose relative frequency is at least `min_support`.

    The first pass finds a bounded set of candidates per column (Misra-Gries), and the second counts only those.
    Returns `column_name`, `key_value` as a string, `estimated_rows` and `total_rows`.
    """
    string_df = df.select(*(col(name).cast("string") for name in columns))
    candidates = string_df.freqItems(list(columns), min_support / 2).first()
    value_structs = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("key_value"),
            coalesce(
                col(name).isin([value for value in values if value is not None]),
                lit(False),
            ).alias("known"),
        )
        for name, values in zip(columns, candidates, strict=True)
    ]
    is_candidate = (col("known") | col("key_value").isNull()).alias("counted")
    counts_df = (
        string_df.select(inline(array(*value_structs)))
        .groupBy(
            "column_name",
            is_candidate,
            when(col("known"), col("key_value")).alias("key_value"),
        )
        .agg(count("*").alias("estimated_rows"))
    )
    return (
        counts_df.withColumn(
            "total_rows", expr("sum(estimated_rows) OVER (PARTITION BY column_name)")
        )
        .filter(
            col("counted") & (col("estimated_rows") / col("total_rows") >= min_support)
        )
        .drop("counted")
    )
