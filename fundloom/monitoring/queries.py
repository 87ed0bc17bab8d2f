"""Built-in monitoring reports. Each takes `books`, the directory containing the input tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fundloom import storage
from fundloom.books import DEFAULT_AS_OF
from fundloom.feeds.layouts import CASH_MOVES, CUSTODY
from fundloom.monitoring import files, risk, runs
from fundloom.session import materialize, new_scratch_path
from fundloom.sinks.delimited import publish_delimited
from fundloom.sinks.tables import publish_table
from fundloom.sources.listing import build_manifest
from fundloom.sources.tables import read_table

RISK_CUTOFF = datetime(2024, 6, 1)


def latest_run(spark: SparkSession, books: str) -> DataFrame:
    """Return the latest run of each job and stage."""
    return runs.get_latest_runs(read_table(spark, books, "run_log"))


def run_outages(spark: SparkSession, books: str) -> DataFrame:
    """Return each streak of consecutive failed runs with its recovery time."""
    return runs.find_outages(read_table(spark, books, "run_log"))


def overdue_jobs(
    spark: SparkSession, books: str, as_of: date = DEFAULT_AS_OF, percentile: int = 95
) -> DataFrame:
    """Return the time since each job and stage last ran, flagging those that have been idle unusually long."""
    return runs.flag_overdue_stages(
        read_table(spark, books, "run_log"), as_of, percentile
    )


def failure_mail(
    spark: SparkSession,
    books: str,
    row_template: str = runs.FAILURE_ROW_TEMPLATE,
    rows_per_page: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write one failure report per job and day to an outbox table, and return that table.

    With `rows_per_page`, long reports are paginated into messages numbered by `page_no` rather than truncated.
    """
    reports = runs.build_failure_reports(
        read_table(spark, books, "run_log"), row_template, rows_per_page
    )
    return publish_table(
        reports, f"{output or new_scratch_path(spark, 'reports')}/outbox"
    )


def run_failure_risk(
    spark: SparkSession,
    books: str,
    cutoff: datetime = RISK_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Train and save a failure model on runs before `cutoff`, score the remaining runs and write the ROC AUC."""
    output = output or new_scratch_path(spark, "risk")
    features = materialize(
        risk.build_risk_features(read_table(spark, books, "run_log")), bulk=True
    )
    is_before_cutoff = col("update_timestamp") < lit(cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    model = risk.fit_risk_model(features.filter(is_before_cutoff))
    storage.publish(spark, f"{output}/model", model.save)
    scored = publish_table(
        risk.score_runs(features.filter(~is_before_cutoff), model), f"{output}/scores"
    )
    publish_delimited(risk.ordered_pair_share(scored), f"{output}/accuracy.csv")
    return scored


def file_manifest(
    spark: SparkSession,
    books: str,
    prefix: str = "exchange/",
    keyword: str = "/input/",
    name_pattern: str | None = None,
) -> DataFrame:
    """List stored files whose paths start with `prefix` and contain `keyword`, with the parsed path fields."""
    return build_manifest(
        read_table(spark, books, "stored_files"), prefix, keyword, name_pattern
    )


def latest_file(spark: SparkSession, books: str) -> DataFrame:
    """Return the latest file of each feed that uses dated file names."""
    return files.get_latest_files(read_table(spark, books, "stored_files"))


def retention_split(
    spark: SparkSession,
    books: str,
    retention_count: int = files.DEFAULT_RETENTION_COUNT,
    output: str | None = None,
) -> DataFrame:
    """Rank archived files by age and write a list of all but the newest `retention_count` in each folder."""
    ranked = files.flag_expired_files(
        read_table(spark, books, "stored_files"), retention_count
    )
    publish_delimited(
        ranked.filter("expired"),
        f"{output or new_scratch_path(spark, 'retention')}/expired.csv",
    )
    return ranked


def file_load_latency(spark: SparkSession, books: str) -> DataFrame:
    """Return the latency from each input file's arrival to its job's next successful load, or null if pending."""
    return files.compute_load_latency(
        read_table(spark, books, "stored_files"), read_table(spark, books, "run_log")
    )


def check_not_empty(spark: SparkSession, books: str) -> DataFrame:
    """Count the records in each pending input file and flag empty files."""
    header_lines = {
        feed.keyword: feed.layout.header_lines for feed in (CASH_MOVES, CUSTODY)
    }
    listing = read_table(spark, books, "stored_files")
    lines = read_table(spark, books, "feed_lines")
    return files.count_pending_records(listing, lines, header_lines)


def decoded_scripts(spark: SparkSession, books: str) -> DataFrame:
    """Decode stored scripts and templates to text, regardless of their encoding."""
    return files.decode_contents(read_table(spark, books, "stored_files"))
