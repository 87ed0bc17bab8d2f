"""Predefined streaming queries over the `books` dataset.

Each query processes the available data, stops, and returns the table it maintains. Rerunning a query with the same
`output` processes only the source files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from fundloom.session import new_scratch_path
from fundloom.sources.tables import stream_table
from fundloom.streaming import files, tables


def stream_route_by_file(
    spark: SparkSession, books: str, output: str | None = None
) -> DataFrame:
    """Partition the feed lines by application and job, and return the totals for each partition."""
    output = output or new_scratch_path(spark, "routed")
    files.start_routing(
        stream_table(spark, books, "feed_lines"), output
    ).awaitTermination()
    return files.compute_route_totals(files.read_routed(spark, output))


def stream_running_pnl(
    spark: SparkSession, books: str, output: str | None = None
) -> DataFrame:
    """Keep each trade file's profit and loss up to date, with its high and its low."""
    return _run_available_now(
        tables.TradeTotals, stream_table(spark, books, "feed_lines"), output
    )


def stream_ledger_upsert(
    spark: SparkSession, books: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest version of each ledger entry, handling out-of-order amendments."""
    return _run_available_now(
        tables.CurrentLedger, stream_table(spark, books, "fund_transactions"), output
    )


def stream_order_upsert(
    spark: SparkSession, books: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest state of each order, handling duplicate and late-arriving responses."""
    return _run_available_now(
        tables.CurrentOrders, stream_table(spark, books, "api_responses"), output
    ).drop("record_no")


def stream_snapshot_value(
    spark: SparkSession, books: str, output: str | None = None
) -> DataFrame:
    """Maintain the control totals of each position snapshot, including late-arriving rows."""
    return _run_available_now(
        tables.SnapshotTotals, stream_table(spark, books, "positions"), output
    )


def stream_run_failures(
    spark: SparkSession, books: str, output: str | None = None
) -> DataFrame:
    """Maintain counts of runs, failures and failing jobs per stage and hour."""
    return _run_available_now(
        tables.HourlyRuns, stream_table(spark, books, "run_log"), output
    )


def _run_available_now(
    table_class: type[tables.StreamingTable], stream_df: DataFrame, output: str | None
) -> DataFrame:
    table = table_class(output or new_scratch_path(stream_df.sparkSession, "table"))
    table.start(stream_df).awaitTermination()
    return table.read(stream_df.sparkSession)
