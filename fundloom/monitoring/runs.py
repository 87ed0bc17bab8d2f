"""Reports on the run log."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lead, max_by, struct, when

from fundloom.functions.dates import format_day
from fundloom.operators.groups import get_latest_rows
from fundloom.operators.ordering import with_next_event
from fundloom.plans.run_log import FAILURE, SUCCESS
from fundloom.sinks.messages import render_html_tables

STAGE_KEY = ["process_id", "logger"]
RUN_ORDER = ["update_timestamp", "run_id"]
FAILURE_ROW_TEMPLATE = "<tr><td>${logger}</td><td>${return_message}</td></tr>"


def get_latest_runs(run_log: DataFrame) -> DataFrame:
    """Return the latest run per job and stage, of any status. Run IDs are not chronological and only break ties."""
    non_key_cols = [name for name in run_log.columns if name not in STAGE_KEY]
    return get_latest_rows(
        run_log.select(*STAGE_KEY, *non_key_cols), STAGE_KEY, RUN_ORDER
    )


def get_finished_runs(run_log: DataFrame) -> DataFrame:
    """Return the runs that succeeded or failed, with a `failed` flag."""
    status = col("return_status")
    return run_log.filter(status.isin(SUCCESS, FAILURE)).withColumn(
        "failed", status == FAILURE
    )


def find_outages(run_log: DataFrame) -> DataFrame:
    """Find streaks of consecutive failures per job and stage by grouping failures on their next success, if any."""
    failed = col("failed")
    message = when(failed, col("return_message")).alias("message")
    runs = get_finished_runs(run_log).select(*STAGE_KEY, *RUN_ORDER, failed, message)
    sort_key = struct(*RUN_ORDER)
    return (
        with_next_event(runs, "recovery", STAGE_KEY, RUN_ORDER, ~failed)
        .filter(failed)
        .groupBy(*STAGE_KEY, "recovery")
        .agg(
            F.min(sort_key).alias("first"),
            count("*").alias("failures"),
            max_by("message", sort_key).alias("message"),
        )
        .selectExpr(
            "first.run_id AS first_run_id",
            *STAGE_KEY,
            "first.update_timestamp AS started_at",
            "failures",
            "message AS last_message",
            "recovery.update_timestamp AS recovered_at",
        )
    )


def flag_overdue_stages(
    run_log: DataFrame, as_of: date, percentile: int = 95
) -> DataFrame:
    """Return the minutes from each job and stage's last run to the start of `as_of`, with an `overdue` flag.

    A job that never starts logs no failure, so a missed run can only be detected from its usual cadence.
    `usual_minutes` is the given `percentile` of the intervals between runs, or null if there are no intervals.
    Runs are first deduplicated by minute, so window size is bounded by the time range rather than the run count.
    """
    cutoff = f"TIMESTAMP_NTZ '{as_of}'"
    run_ages = run_log.filter(f"update_timestamp < {cutoff}").selectExpr(
        *STAGE_KEY, f"({cutoff} - update_timestamp) div INTERVAL 1 MINUTE AS age"
    )
    window = Window.partitionBy(STAGE_KEY)
    reaches_percentile = (
        count("pause").over(window.orderBy("pause")) * 100
        >= count("pause").over(window) * percentile
    )
    return (
        run_ages.distinct()
        .withColumn("pause", lead("age").over(window.orderBy("age")) - col("age"))
        .withColumn("usual", when(reaches_percentile, col("pause")))
        .groupBy(STAGE_KEY)
        .agg(
            F.min("age").alias("silent_minutes"), F.min("usual").alias("usual_minutes")
        )
        .withColumn("overdue", col("silent_minutes") > col("usual_minutes"))
    )


def build_failure_reports(
    run_log: DataFrame,
    row_template: str = FAILURE_ROW_TEMPLATE,
    rows_per_page: int | None = None,
) -> DataFrame:
    """Build a `subject` and HTML `body` for each job and day with failures, listing them all chronologically."""
    failures = run_log.filter(col("return_status") == FAILURE)
    failures = failures.withColumn("run_date", col("update_timestamp").cast("date"))
    bodies = render_html_tables(
        failures, row_template, ["process_id", "run_date"], RUN_ORDER, rows_per_page
    )
    subject = concat_ws(" ", "process_id", format_day(col("run_date")))
    keys = [name for name in bodies.columns if name not in ("row_count", "body")]
    return bodies.select(
        *keys, col("row_count").alias("failures"), subject.alias("subject"), "body"
    )
