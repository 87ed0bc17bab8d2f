"""Join-based updates by key, equivalent to running one UPDATE per change in order. Rows are never inserted."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from fundloom.functions.names import column, quoted
from fundloom.operators.joins import join_on_keys
from fundloom.operators.ordering import with_row_index
from fundloom.session import materialize

# Maximum number of changes per key that are collected into a single array.
CHANGES_AT_ONCE = 10_000


def update_by_key(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Overwrite `columns` with the values, including nulls, from the latest change for each key.

    The `updated` column flags rows matched by this or any previous update.
    """
    latest_change = max_by(struct(*map(quoted, columns)), struct(*order)).alias(
        "_change"
    )
    change = col("_change")
    new_values = {
        name: when(change.isNotNull(), change[name]).otherwise(column(name))
        for name in columns
    }
    previously_updated = (
        col("updated").eqNullSafe(True) if "updated" in target.columns else lit(False)
    )
    return (
        join_on_keys(
            target, changes.groupBy(*map(quoted, keys)).agg(latest_change), keys, "left"
        )
        .withColumns(new_values | {"updated": previously_updated | change.isNotNull()})
        .drop("_change")
    )


def accumulate_by_key(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    amounts: Mapping[str, str],
) -> DataFrame:
    """Increment target columns by the sum of the changes for each key.

    `amounts` maps each target column to the change column added to it. Null target values stay null. The number of
    matching changes is added to `moves`, which starts at zero if absent.
    """
    sums = struct(
        *(F.sum(quoted(amount_col)).alias(name) for name, amount_col in amounts.items())
    ).alias("_change")
    totals_df = changes.groupBy(*map(quoted, keys)).agg(
        sums, count("*").alias("_moves")
    )
    new_values = {
        name: column(name) + zeroifnull(col("_change")[name]) for name in amounts
    }
    previous_count = zeroifnull("moves") if "moves" in target.columns else lit(0)
    return (
        join_on_keys(target, totals_df, keys, "left")
        .withColumns(new_values | {"moves": previous_count + zeroifnull("_moves")})
        .drop("_change", "_moves")
    )


def apply_sequential_updates(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, str],
    condition: str,
    order: Sequence[str],
) -> DataFrame:
    """Apply each key's changes in order, so that every change sees the result of the previous ones.

    `assignments` and `condition` are SQL expressions over `target.<column>` and `change.<column>`. A change applies
    all its assignments simultaneously, and only where the condition is true. Each key's changes are split into
    batches of `CHANGES_AT_ONCE`, and every additional batch costs one more join.
    """
    changes = with_row_index(
        changes.dropna(subset=list(map(quoted, keys))), "_place", keys, order
    )
    indexed_change = struct(
        "_place", struct(*map(quoted, changes.columns)).alias("change")
    )
    batches = changes.groupBy(
        *map(quoted, keys), expr(f"_place div {CHANGES_AT_ONCE}").alias("_turn")
    )
    batches = materialize(
        batches.agg(
            sort_array(collect_list(indexed_change))["change"].alias("_changes")
        )
    )

    row_struct = struct(*map(quoted, target.columns)).cast(target.schema.toNullable())
    if unknown_cols := assignments.keys() - set(target.columns):
        raise ValueError(f"The target has no columns {sorted(unknown_cols)}")
    value_exprs = {
        name: assignments.get(name, f"target.{quoted(name)}") for name in target.columns
    }
    fields_sql = ", ".join(
        f"CAST({value_exprs[name]} AS {dtype}) AS {quoted(name)}"
        for name, dtype in target.dtypes
    )
    updated_row = expr(
        f"aggregate(_changes, _row, (target, change) -> IF({condition}, struct({fields_sql}), target))"
    )
    last_batch_index = batches.agg(F.max("_turn")).first()[0] or 0
    for batch_index in range(last_batch_index + 1):
        joined_df = join_on_keys(
            target, batches.filter(col("_turn") == batch_index), keys, "left"
        ).withColumn("_row", row_struct)
        target = joined_df.select(inline(array(coalesce(updated_row, "_row"))))
        target = (
            materialize(target, bulk=True) if batch_index < last_batch_index else target
        )
    return target
