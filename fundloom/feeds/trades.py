"""Profit and loss (P&L) for trade files: the running total of signed quantity times price, and FIFO realised P&L."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    expr,
    inline,
    lag,
    least,
    lit,
    nullifzero,
    struct,
    when,
    zeroifnull,
)

from fundloom.books import AMOUNT_TYPE, TOTAL_TYPE
from fundloom.feeds.layouts import TRADES
from fundloom.operators.columns import union_by_name
from fundloom.operators.ordering import RunningAggregate, running
from fundloom.session import materialize
from fundloom.sinks.delimited import publish_delimited, read_delimited
from fundloom.sources.delimited import parse_records
from fundloom.sources.lines import LINES_PER_BLOCK, line_block_id, read_lines

# Summary of the line range [`first_line`, `end_line`); `trades` counts the lines with a non-null trade value.
SEGMENT_SCHEMA = f"""
    file_path string, first_line bigint, end_line bigint, trades bigint, last_line_no bigint,
    pnl {TOTAL_TYPE}, high_pnl {TOTAL_TYPE}, low_pnl {TOTAL_TYPE}
"""


def trade_value() -> Column:
    """Return quantity times price, or null if the quantity is null or zero."""
    return (nullifzero("qty") * col("price")).cast(AMOUNT_TYPE)


def compute_running_pnl(lines: DataFrame) -> DataFrame:
    """Return each trade with its per-file `row_index`, its value `daily_pnl` and the per-file total `running_pnl`.

    The running total is null where the trade value is null and resumes afterwards. Rows are sorted by file and index.
    """
    daily_pnl = col("daily_pnl")
    trades = parse_records(lines, TRADES.layout).withColumn("daily_pnl", trade_value())
    running_aggs = {
        "trades": RunningAggregate(F.sum, lit(1)),
        "total": RunningAggregate(F.sum, daily_pnl),
    }
    return running(
        trades,
        ["file_path"],
        ["line_no"],
        running_aggs,
        block=line_block_id(),
        keep_sorted=True,
    ).select(
        "file_path",
        (col("trades") - 1).alias("row_index"),
        "qty",
        "price",
        daily_pnl,
        when(daily_pnl.isNotNull(), col("total")).alias("running_pnl"),
    )


def write_running_pnl(
    spark: SparkSession, input_dir: str, output_path: str
) -> DataFrame:
    """Read the trade files in a folder, write their profit and loss in order as CSV, and return what was written."""
    lines = read_lines(spark, input_dir, header_lines=TRADES.layout.header_lines)
    result = compute_running_pnl(lines)
    publish_delimited(result, output_path)
    return read_delimited(spark, output_path, result.schema)


def match_trades_fifo(lines: DataFrame) -> DataFrame:
    """Return the FIFO `realised` P&L and the remaining open position for each trade with a non-null value.

    At any trade, the closed quantity is the smaller of the cumulative bought and sold quantities. The smaller side is
    fully matched, and the larger side is matched up to the lot at which it reaches that quantity. That lot is found
    with an as-of lookup on the side's cumulative quantity, which avoids replaying a whole file in a single task.
    """
    qty, price = col("qty"), col("price")
    notional = (F.abs(qty) * price).cast(AMOUNT_TYPE)
    is_buy = (qty > 0) & price.isNotNull()
    is_sell = (qty < 0) & price.isNotNull()
    amounts = {
        "bought": (is_buy, qty),
        "sold": (is_sell, -qty),
        "paid": (is_buy, notional),
        "received": (is_sell, notional),
    }
    running_aggs = {
        name: RunningAggregate(F.sum, when(side, amount).otherwise(0))
        for name, (side, amount) in amounts.items()
    }
    running_aggs["records"] = RunningAggregate(F.sum, lit(1))
    trades = running(
        parse_records(lines, TRADES.layout),
        ["file_path"],
        ["line_no"],
        running_aggs,
        block=line_block_id(),
    )

    is_long = col("bought") >= col("sold")
    closed_qty = least("bought", "sold")
    lot = expr(
        "IF(qty > 0, (bought AS units, paid AS value, price), (sold AS units, received AS value, price))"
    )
    lot_row = struct(
        (qty > 0).alias("is_long"), lot["units"].alias("units"), lot.alias("lot")
    )
    probe_row = struct(
        is_long.alias("is_long"), closed_qty.alias("units"), lit(None).alias("lot")
    )
    lots_and_probes = trades.filter(is_buy | is_sell).select(
        "*", inline(array(lot_row, probe_row))
    )
    lots_and_probes = materialize(
        lots_and_probes.withColumn("asks", col("lot").isNull()), bulk=True
    )
    boundary_lot_agg = {"lot": RunningAggregate(F.min, col("lot"))}
    matched = running(
        lots_and_probes,
        ["file_path", "is_long"],
        [desc("units"), col("asks")],
        boundary_lot_agg,
    ).filter("asks")

    closed_value = expr(
        f"CAST(lot.value - CAST((lot.units - units) * lot.price AS {AMOUNT_TYPE}) AS {TOTAL_TYPE})"
    )
    realised = when(is_long, col("received") - closed_value).otherwise(
        closed_value - col("paid")
    )
    totals = materialize(
        matched.withColumn("running_realised", realised).drop("lot"), bulk=True
    )
    lag_agg = {
        "previous": RunningAggregate(F.max, struct("line_no", "running_realised"))
    }
    running_realised = col("running_realised")
    open_qty = col("bought") - col("sold")
    open_cost = col("paid") - col("received") + running_realised
    return running(
        totals,
        ["file_path"],
        ["line_no"],
        lag_agg,
        inclusive=False,
        block=line_block_id(),
    ).select(
        "file_path",
        (col("records") - 1).alias("row_index"),
        qty,
        price,
        (running_realised - zeroifnull("previous.running_realised")).alias("realised"),
        running_realised,
        open_qty.alias("open_qty"),
        open_cost.alias("open_cost"),
        ((open_qty * price).cast(TOTAL_TYPE) - open_cost).alias("unrealised"),
    )


def lines_to_segments(lines: DataFrame) -> DataFrame:
    """Convert each line to a `SEGMENT_SCHEMA` row, including non-trade lines so that gaps can be detected."""
    trades = parse_records(lines, TRADES.layout).select(
        "file_path", "line_no", trade_value().cast(TOTAL_TYPE).alias("pnl")
    )
    line_no = col("line_no")
    has_value = col("pnl").isNotNull()
    non_trade_lines = lines.filter(
        (line_no < TRADES.layout.header_lines) | (col("line_text") == "")
    )
    return union_by_name([trades, non_trade_lines]).select(
        "file_path",
        line_no.alias("first_line"),
        (line_no + 1).alias("end_line"),
        has_value.cast("bigint").alias("trades"),
        when(has_value, line_no).alias("last_line_no"),
        *(col("pnl").alias(name) for name in ("pnl", "high_pnl", "low_pnl")),
    )


def merge_adjacent_segments(segments: DataFrame) -> DataFrame:
    """Merge contiguous segments within each block of lines, preserving gaps for late-arriving lines."""
    partition_cols = ["file_path", "block"]
    window = Window.partitionBy(partition_cols).orderBy("first_line")
    segments_with_group_id = (
        segments.withColumn("block", expr(f"first_line div {LINES_PER_BLOCK}"))
        .withColumn("after_gap", col("first_line") > lag("end_line").over(window))
        .withColumn("stretch", count_if("after_gap").over(window))
    )
    return combine_segment_summaries(
        segments_with_group_id, [*partition_cols, "stretch"]
    ).drop("block", "stretch")


def combine_segment_summaries(
    summaries: DataFrame, group_cols: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Aggregate consecutive segment summaries, offsetting each high and low by the preceding cumulative P&L."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("first_line")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        summaries.withColumn("before", zeroifnull(F.sum("pnl").over(preceding_window)))
        .groupBy(*group_cols)
        .agg(
            F.min("first_line").alias("first_line"),
            F.max("end_line").alias("end_line"),
            F.sum("trades").alias("trades"),
            F.max("last_line_no").alias("last_line_no"),
            F.sum("pnl").alias("pnl"),
            F.max(col("before") + col("high_pnl")).alias("high_pnl"),
            F.min(col("before") + col("low_pnl")).alias("low_pnl"),
        )
    )
