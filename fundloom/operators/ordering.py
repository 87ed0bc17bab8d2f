"""Skew-resistant row numbers, running totals and next-event lookups.

A window sorts each partition in a single task, so one very large file, fund or job would become a straggler. These
operators split the sort order into blocks and aggregate each block. The totals of all preceding blocks are then
prepended to each block as a carry row, and the window is evaluated per block.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from fundloom import storage
from fundloom.operators.columns import union_by_name
from fundloom.operators.joins import join_null_safe
from fundloom.session import materialize

SortOrder = Sequence[Column | str]

_BLOCK_COLUMN = "_block"
_CARRY_COLUMN = "_carried"


class RunningAggregate(NamedTuple):
    """A value to accumulate and an aggregate that can merge its own partial results: sum, min, max or bit_xor.

    `per` lists additional grouping keys that apply only to this aggregate.
    """

    fold: Callable[[str], Column]
    value: Column
    per: Sequence[str] = ()


def running(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    aggregates: Mapping[str, RunningAggregate],
    *,
    inclusive: bool = True,
    block: Column | None = None,
    keep_sorted: bool = False,
) -> DataFrame:
    """Add one column per aggregate, computed from the start of the group to the current row.

    Null keys form their own group. If `inclusive` is false, the current row is excluded and the first row gets null.
    `block` is an optional expression, non-decreasing in the sort order, that splits groups into task-sized blocks.
    It saves a shuffle; by default the rows are range partitioned, which balances any key distribution.
    With `keep_sorted`, the single shuffle of those blocks also sorts the result by `group_cols` and `order_by`.
    """
    df = df.withColumns(
        {name: aggregate.value for name, aggregate in aggregates.items()}
    )
    if block is None:
        # Range bounds are sampled, so materialize the block assignments before they are read twice.
        df = materialize(
            df.repartitionByRange(*group_cols, *order_by).withColumn(
                _BLOCK_COLUMN, spark_partition_id()
            ),
            bulk=True,
        )
    else:
        df = df.withColumn(_BLOCK_COLUMN, block)
    exprs_by_keys: dict[tuple[str, ...], dict[str, Column]] = defaultdict(dict)
    for name, aggregate in aggregates.items():
        exprs_by_keys[(*group_cols, *aggregate.per)][name] = aggregate.fold(name)

    carry_dfs = [
        _compute_block_prefix_totals(df, keys, agg_exprs)
        for keys, agg_exprs in exprs_by_keys.items()
    ]
    blocks = union_by_name([df.withColumn(_CARRY_COLUMN, lit(False)), *carry_dfs])
    if block is None:
        # There is only one range per task, so hash partitioning would give some tasks several and leave others idle.
        blocks = blocks.repartitionById(storage.count_input_files(df), _BLOCK_COLUMN)
    elif keep_sorted:
        blocks = blocks.repartitionByRange(*group_cols, _BLOCK_COLUMN)
    for keys, agg_exprs in exprs_by_keys.items():
        window = (
            Window.partitionBy(*keys, _BLOCK_COLUMN)
            .orderBy(desc(_CARRY_COLUMN), *order_by)
            .rowsBetween(
                Window.unboundedPreceding, Window.currentRow if inclusive else -1
            )
        )
        blocks = blocks.withColumns(
            {name: expr.over(window) for name, expr in agg_exprs.items()}
        )
    if keep_sorted:
        blocks = blocks.sortWithinPartitions(
            *group_cols, _BLOCK_COLUMN, desc(_CARRY_COLUMN), *order_by
        )
    return blocks.filter(~col(_CARRY_COLUMN)).drop(_BLOCK_COLUMN, _CARRY_COLUMN)


def with_row_index(
    df: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    order_by: SortOrder,
    *,
    block: Column | None = None,
) -> DataFrame:
    """Add a consecutive, 0-based row index within each group."""
    numbered = running(
        df,
        group_cols,
        order_by,
        {output_col: RunningAggregate(F.sum, lit(1))},
        block=block,
    )
    return numbered.withColumn(output_col, col(output_col) - 1)


def with_running_sum(
    df: DataFrame,
    output_col: str,
    value_col: str,
    group_cols: Sequence[str],
    order_by: SortOrder,
    *,
    subtotals: Mapping[str, Sequence[str]] | None = None,
    block: Column | None = None,
) -> DataFrame:
    """Add the cumulative sum of `value_col`. The sum is null where the value is null and resumes at the next value.

    `subtotals` maps additional sum columns to their extra grouping keys. They require no additional shuffle.
    """
    sums = {
        name: RunningAggregate(F.sum, col(value_col), keys)
        for name, keys in {output_col: (), **(subtotals or {})}.items()
    }
    summed = running(df, group_cols, order_by, sums, block=block)
    return summed.withColumns(
        {name: when(col(value_col).isNotNull(), col(name)) for name in sums}
    )


def with_next_event(
    df: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    is_event: Column,
    *,
    inclusive: bool = True,
) -> DataFrame:
    """Add a struct of the `order_by` columns from the group's next row matching `is_event`, or null if none does."""
    next_event = RunningAggregate(F.min, when(is_event, struct(*order_by)))
    return running(
        df,
        group_cols,
        [desc(key) for key in order_by],
        {output_col: next_event},
        inclusive=inclusive,
    )


def compute_lower_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: Column | int = 1
) -> DataFrame:
    """Return the exact lower `median` of each group's non-null values, with their count as `group_rows`.

    `weight` is the number of observations that each row represents.
    """
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.sum(lit(weight)).alias("count"))
    )
    cumulative = running(
        counts,
        group_cols,
        [value_col],
        {"reached": RunningAggregate(F.sum, col("count"))},
    )
    group_sizes = cumulative.groupBy(*group_cols).agg(
        F.sum("count").alias("group_rows")
    )
    median_rank = F.expr("(group_rows + 1) div 2")
    return (
        join_null_safe(cumulative, group_sizes, group_cols)
        .filter(
            (col("reached") >= median_rank)
            & (col("reached") - col("count") < median_rank)
        )
        .select(*group_cols, col(value_col).alias("median"), "group_rows")
    )


def _compute_block_prefix_totals(
    df: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, Column]
) -> DataFrame:
    """Return a carry row with the totals of all preceding blocks for each block except the first in its group."""
    totals = df.groupBy(*keys, _BLOCK_COLUMN).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    window = Window.partitionBy(*keys).orderBy(_BLOCK_COLUMN)
    preceding_blocks = window.rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumns(
        {_CARRY_COLUMN: row_number().over(window) > 1}
        | {name: expr.over(preceding_blocks) for name, expr in agg_exprs.items()}
    ).filter(_CARRY_COLUMN)
