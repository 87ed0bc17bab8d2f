"""Change data capture (CDC) for feeds that deliver a full snapshot in every file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by, struct, when

from fundloom.operators.joins import join_null_safe
from fundloom.operators.ordering import with_next_event


def diff_consecutive_files(
    files_df: DataFrame,
    records_df: DataFrame,
    key_col: str,
    value_cols: Sequence[str],
    order: str = "line_no",
) -> DataFrame:
    """Compare each file in `files_df` with the previous file in its `series`, ordered by `file_path`.

    Returns the newer `file_path`, `key_col`, a `change_type` of 'ADDED', 'REMOVED' or 'CHANGED', and `old` and `new`
    structs containing `value_cols`. Each file is deduplicated by key, keeping the first record by `order`, and records
    with a null key are ignored. An empty file marks all of the previous file's keys as removed.
    """
    files_df = files_df.select("file_path", "series")
    file_pairs_df = with_next_event(
        files_df, "next", ["series"], ["file_path"], lit(True), inclusive=False
    )
    # Unpivot the pairs, since a file can be the old side of one comparison and the new side of another.
    file_sides_df = file_pairs_df.dropna(subset="next").selectExpr(
        "next.file_path AS later",
        "stack(2, file_path, 'old', next.file_path, 'new') AS (file_path, side)",
    )
    agg_exprs = [
        min_by(struct(*value_cols), when(col("side") == side, col(order))).alias(side)
        for side in ("old", "new")
    ]
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "ADDED").when(new.isNull(), "REMOVED").otherwise("CHANGED")
    )
    return (
        join_null_safe(records_df.dropna(subset=key_col), file_sides_df, ["file_path"])
        .groupBy("later", key_col)
        .agg(*agg_exprs)
        .filter(~old.eqNullSafe(new))
        .select(
            col("later").alias("file_path"),
            key_col,
            change_type.alias("change_type"),
            old,
            new,
        )
    )
