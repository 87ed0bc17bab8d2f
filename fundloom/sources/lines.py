"""Read text files into a DataFrame of lines with `file_path`, a 0-based `line_no` and `line_text`.

Rules, reports and running totals all depend on a record's position in its file, which Spark's readers do not preserve.
Exposing the position as a column lets a single query plan process any number of files of any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    expr,
    first,
    greatest,
    least,
    left,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fundloom import storage
from fundloom.functions import paths
from fundloom.functions.fields import has_unclosed_quote
from fundloom.operators.joins import join_null_safe
from fundloom.operators.ordering import RunningAggregate, running, with_row_index
from fundloom.session import batched_file_listing, materialize

LINES_PER_BLOCK = 16_384
# 0-based index among the non-empty lines after a file's header. When present, it avoids a shuffle to index records.
RECORD_NO_COL = "_record_no"

# Split on line feeds only, so that carriage returns inside fields are preserved.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def read_lines(
    spark: SparkSession,
    folder: str,
    names: Sequence[str] | None = None,
    *,
    pattern: str | None = None,
    header_lines: int = 0,
    multiline: bool = False,
    separator: str = ",",
    count_records: bool = False,
) -> DataFrame:
    """Read the lines of the inputs in `folder`: those in `names`, else those matching the glob `pattern`, else all.

    An input is a file, or a directory of part files concatenated in name order; `file_path` is the input's name.
    Every part starts with the same `header_lines`, and only the first part's are kept. With `multiline`, a line break
    inside a quoted field does not end the line; fields are delimited by `separator`.

    `count_records` adds `RECORD_NO_COL` if the scan can compute it: with at most one header line and no `multiline`.
    """
    input_paths = [storage.literal_path(folder)]
    if names is not None:
        input_paths = [storage.literal_path(f"{folder}/{name}") for name in names]
    elif pattern:
        input_paths = [
            path
            for path in [f"{input_paths[0]}/{pattern}"]
            if storage.glob_status(spark, path)
        ]
    with batched_file_listing(spark):
        text_df = spark.read.options(**TEXT_OPTIONS).text(input_paths)
    lines_df = _assign_line_numbers(text_df, folder, header_lines)
    if not count_records or header_lines > 1 or multiline:
        lines_df = lines_df.drop(RECORD_NO_COL)
    if multiline:
        lines_df = _merge_multiline_records(lines_df, separator)
    line = col("line_text")
    return lines_df.withColumn(
        "line_text",
        when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line),
    )


def line_block_id() -> Column:
    """Return an ID that buckets consecutive lines into blocks, for the `block` argument of the ordering operators."""
    return expr(f"line_no div {LINES_PER_BLOCK}")


def with_file_row_index(df: DataFrame, output_col: str) -> DataFrame:
    """Add a 0-based row index within each file, ordered by `line_no` and counting only the rows in `df`."""
    return with_row_index(
        df, output_col, ["file_path"], ["line_no"], block=line_block_id()
    )


def with_global_row_index(
    df: DataFrame, output_col: str, file_index_col: str
) -> DataFrame:
    """Add a 0-based row index across all files, ordered by `file_path` and then by the per-file `file_index_col`."""
    row_counts_df = df.groupBy("file_path").count()
    offsets_df = running(
        row_counts_df,
        [],
        ["file_path"],
        {output_col: RunningAggregate(F.sum, col("count"))},
        inclusive=False,
    )
    joined_df = join_null_safe(df, offsets_df.drop("count"), ["file_path"])
    return joined_df.withColumn(
        output_col, zeroifnull(output_col) + col(file_index_col)
    )


def _assign_line_numbers(
    text_df: DataFrame, folder: str, header_lines: int
) -> DataFrame:
    """Number each line as its index within its file split plus the line count of the input's preceding splits.

    The scan is materialized first, so inputs are read only once and the lines stay readable after the files are archived.
    """
    text_df = text_df.selectExpr(
        "_metadata.file_path AS part",
        "_metadata.file_block_start AS split",
        "value AS line_text",
    )
    # A task reads few splits, so its partition ID and a hash identify a split far more cheaply than the full path.
    split_key = {"task": spark_partition_id(), "split_hash": xxhash64("part", "split")}
    # This second counter only increments on the rows it is evaluated for, i.e. the non-empty lines.
    non_empty_id = when(~col("line_text").isin("", "\r"), monotonically_increasing_id())
    counters = {"sequence": monotonically_increasing_id(), "filled": non_empty_id}
    scanned_df = materialize(text_df.withColumns(split_key | counters), bulk=True)
    split_stats_df = scanned_df.groupBy(*split_key, "part", "split").agg(
        F.min("sequence").alias("first"),
        count("*").alias("lines"),
        F.min("filled").alias("first_filled"),
        count("filled").alias("filled_lines"),
        expr("min(sequence) <=> min(sequence) FILTER (WHERE filled IS NOT NULL)").alias(
            "starts_filled"
        ),
    )

    input_name = paths.path_segment(
        paths.strip_uri_prefix(
            col("part"), storage.depth(text_df.sparkSession, folder)
        ),
        0,
    )
    input_window = Window.partitionBy("file_path").orderBy("part", "split")
    part_window = Window.partitionBy("file_path", "part").orderBy("split")
    remaining_header_lines = header_lines - (
        F.sum("lines").over(part_window) - col("lines")
    )
    is_later_part = col("part") != first("part").over(input_window)
    line_count = col("lines") - col("skipped")
    record_count = col("filled_lines") - col("heading")
    offsets_df = materialize(
        split_stats_df.withColumn("file_path", paths.percent_decode(input_name))
        .withColumn(
            "skipped",
            when(
                is_later_part, least(greatest(remaining_header_lines, lit(0)), "lines")
            ).otherwise(0),
        )
        .withColumn(
            "heading", ((remaining_header_lines > 0) & col("starts_filled")).cast("int")
        )
        .select(
            *split_key,
            "file_path",
            (col("first") + col("skipped")).alias("first"),
            (F.sum(line_count).over(input_window) - line_count).alias("offset"),
            (
                F.sum(record_count).over(input_window)
                - col("filled_lines")
                - col("first_filled")
            ).alias("shift"),
        )
    )
    joined_df = scanned_df.join(offsets_df, list(split_key)).filter("sequence >= first")
    line_no_expr = "offset + (sequence - first) AS line_no"
    record_no_expr = f"filled + shift AS {RECORD_NO_COL}"
    return joined_df.selectExpr("file_path", line_no_expr, "line_text", record_no_expr)


def _merge_multiline_records(lines_df: DataFrame, separator: str) -> DataFrame:
    """Merge the lines of records whose quoted fields contain line breaks, keeping each record's first `line_no`.

    Only files with a line that ends inside quotes are processed. Lines from an unterminated quote onward are left
    unchanged for the parser to reject.
    """
    has_open_quote = has_unclosed_quote(col("line_text"), separator)
    multiline_files_df = materialize(
        lines_df.filter(has_open_quote).select("file_path").distinct()
    )
    if multiline_files_df.isEmpty():
        return lines_df
    quote_state_df = materialize(
        _with_quote_state(
            join_null_safe(lines_df, multiline_files_df, ["file_path"], "left_semi"),
            separator,
        ),
        bulk=True,
    )
    first_line_agg = {
        "first_line": RunningAggregate(
            F.max, when(~col("starts_within"), col("line_no"))
        )
    }
    fragments_df = running(
        quote_state_df.filter("starts_within OR ends_within"),
        ["file_path"],
        ["line_no"],
        first_line_agg,
    )
    record_key = ["file_path", "first_line"]
    complete_keys_df = fragments_df.filter("NOT ends_within").select(record_key)
    sorted_fragments = sort_array(collect_list(struct("line_no", "line_text")))
    merged_df = (
        join_null_safe(fragments_df, complete_keys_df, record_key, "left_semi")
        .groupBy(record_key)
        .agg(array_join(sorted_fragments["line_text"], "\n"))
    )
    return (
        join_null_safe(lines_df, multiline_files_df, ["file_path"], "left_anti")
        .union(
            quote_state_df.filter("NOT (starts_within OR ends_within)").select(
                lines_df.columns
            )
        )
        .union(
            join_null_safe(
                fragments_df, complete_keys_df, record_key, "left_anti"
            ).select(lines_df.columns)
        )
        .union(merged_df)
    )


def _with_quote_state(lines_df: DataFrame, separator: str) -> DataFrame:
    """Flag whether each line `starts_within` and `ends_within` quotes, without processing a whole file in one task.

    A line either resets the quote state (it ends in the same state however it starts), preserves it, or toggles it.
    The state at any line therefore follows from the last reset and the number of toggles since.
    """
    line = col("line_text")
    block_id = line_block_id()
    text_by_start_state = {"from_outside": line, "from_within": concat(lit('"'), line)}
    lines_df = lines_df.withColumns(
        {
            name: has_unclosed_quote(text, separator)
            for name, text in text_by_start_state.items()
        }
    )
    toggle_count_agg = {
        "flips": RunningAggregate(F.sum, expr("int(from_outside AND NOT from_within)"))
    }
    lines_df = running(
        lines_df,
        ["file_path"],
        ["line_no"],
        toggle_count_agg,
        inclusive=False,
        block=block_id,
    ).fillna({"flips": 0})
    reset_state = expr(
        "IF(from_outside = from_within, struct(line_no, flips + int(from_outside) AS parity), NULL)"
    )
    lines_df = running(
        lines_df,
        ["file_path"],
        ["line_no"],
        {"last": RunningAggregate(F.max, reset_state)},
        inclusive=False,
        block=block_id,
    )
    return lines_df.selectExpr(
        "file_path",
        "line_no",
        "line_text",
        "(flips + zeroifnull(last.parity)) % 2 = 1 AS starts_within",
        "IF(starts_within, from_within, from_outside) AS ends_within",
    )
