"""The load stage: read and validate pending files, quarantine invalid records, deliver the rest and archive the files.

Pending files are loaded in batches, oldest first, but each file succeeds or fails independently. Each batch
checkpoints its progress in its own folder, so a rerun after an interruption resumes without repeating completed steps.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lit,
    when,
)

from fundloom import storage
from fundloom.folders import FILES_SCHEMA
from fundloom.functions import paths
from fundloom.functions.names import quoted
from fundloom.operators.columns import Constant, insert_constants
from fundloom.operators.joins import join_null_safe
from fundloom.operators.validation import (
    VIOLATIONS_COLUMN,
    Rule,
    Severity,
    flag_violations,
    has_violations,
    override_violations,
)
from fundloom.plans.exchange import RunContext
from fundloom.plans.inbox import ARRIVAL_ORDER, Inbox
from fundloom.plans.run_log import FAILURE, PROCESSING, SUCCESS, format_error
from fundloom.plans.targets import Delivery, Target, deliver
from fundloom.session import intermediate_scope, materialize
from fundloom.sinks.quarantine import write_violations
from fundloom.sources.delimited import (
    Layout,
    discover_fields,
    parse_numbers_as_text,
    parse_records,
)

UNREADABLE_RECORD = "Layout Validation: Unreadable Record"

LINEAGE_COLUMNS = ["file_path", "line_no", "original_index"]
RESERVED_COLUMNS = {
    *LINEAGE_COLUMNS,
    "last_modified",
    "unreadable",
    VIOLATIONS_COLUMN,
    "column_pos",
    "reason",
}
OUTCOME_SCHEMA = f"{FILES_SCHEMA}, records bigint, offenders bigint, delivered bigint, status string, message string"


@dataclass(frozen=True)
class Load:
    """Configuration for a load stage: the file layout, per-file validation rules and targets.

    The job loads files named `<job>_<timestamp>.<extension>` or, if `keyword` is set, files whose path contains it.
    With `strict`, a single malformed record fails its file; otherwise unparseable fields become null. If the layout
    has no fields, all columns are read as strings and named from the header.

    With `text_fallback`, numbers are delivered as strings, so a file with an integer overflow passes through as
    written. `max_files` limits the batch size. Disabling `numbered` avoids a shuffle when no target needs
    `original_index`.
    """

    targets: Sequence[Target]
    layout: Layout = field(default_factory=Layout)
    constants: Sequence[Constant] = ()
    rules: Sequence[Rule] = ()
    severity: Severity = Severity.DROP
    strict: bool = True
    keyword: str | None = None
    text_fallback: bool = False
    max_files: int = 10_000
    numbered: bool = True

    def __post_init__(self) -> None:
        Severity(self.severity)
        if not self.numbered and (self.rules or self.strict):
            raise ValueError(
                "Violations are reported by their original_index, so a load that checks must be numbered"
            )

    def takes(self, path: Column, job_name: str) -> Column:
        return (
            paths.job_of(path) == job_name
            if self.keyword is None
            else path.contains(self.keyword)
        )


def validate_records(lines_df: DataFrame, load: Load) -> DataFrame:
    """Parse and validate lines into typed records with constants, lineage columns, `unreadable` and `violations`."""
    layout = load.layout
    if not layout.fields:
        layout = replace(
            layout,
            fields=discover_fields(lines_df, layout),
            by_name=layout.header_lines > 0,
        )
    if not layout.fields:
        # Empty files have no columns or records to validate.
        load = replace(load, constants=(), rules=())
    if reserved_names := [
        name for name in layout.names if name.lower() in RESERVED_COLUMNS
    ]:
        raise ValueError(
            f"A load uses the names {reserved_names} itself; give those fields other names in the layout"
        )
    parse = parse_numbers_as_text if load.text_fallback else parse_records
    records_df = parse(
        lines_df,
        layout,
        index="original_index" if load.numbered else None,
        audit=load.strict,
    )
    lineage_cols = [name for name in LINEAGE_COLUMNS if name in records_df.columns]
    is_malformed = col("unreadable") if load.strict else lit(False)
    records_df = records_df.select(
        *map(quoted, layout.names), *lineage_cols, is_malformed.alias("unreadable")
    )
    records_df = insert_constants(records_df, load.constants)
    flagged_df = flag_violations(
        records_df,
        load.rules,
        "line_no",
        scope=["file_path"],
        columns=get_feed_columns(records_df),
    )
    return override_violations(flagged_df, col("unreadable"), UNREADABLE_RECORD)


def get_feed_columns(records_df: DataFrame) -> list[str]:
    """Return the feed's data columns, excluding lineage and validation columns."""
    return [
        name
        for name in records_df.columns
        if name not in (*LINEAGE_COLUMNS, "unreadable", VIOLATIONS_COLUMN)
    ]


def compute_file_outcomes(
    files_df: DataFrame, records_df: DataFrame, load: Load
) -> DataFrame:
    """Return one `OUTCOME_SCHEMA` row per file, with its record counts, validation status and any failure reason."""
    counts_df = records_df.groupBy("file_path").agg(
        count("*").alias("records"),
        count_if(has_violations()).alias("offenders"),
        count_if("unreadable").alias("unreadable"),
    )
    failure_reason = when(
        col("unreadable") > 0, format_string("Unreadable records: %d", "unreadable")
    )
    status_message = lit(SUCCESS)
    if any(rule.kind == "not_empty" for rule in load.rules):
        status_message = when(col("records") == 0, "No data").otherwise(status_message)
    if load.severity == Severity.FAIL:
        failure_reason = failure_reason.when(
            col("offenders") > 0, format_string("Invalid records: %d", "offenders")
        )
        failure_reason = failure_reason.when(status_message != SUCCESS, status_message)
    dropped_count = col("offenders") if load.severity == Severity.DROP else lit(0)
    return (
        files_df.join(counts_df, "file_path", "left")
        .fillna(0)
        .select(
            *files_df.columns,
            "records",
            "offenders",
            when(failure_reason.isNull(), col("records") - dropped_count)
            .otherwise(0)
            .alias("delivered"),
            when(failure_reason.isNull(), SUCCESS).otherwise(FAILURE).alias("status"),
            coalesce(failure_reason, status_message).alias("message"),
        )
    )


def get_accepted_files(outcomes_df: DataFrame) -> DataFrame:
    return outcomes_df.filter(col("status") == SUCCESS).select(
        "file_path", "last_modified"
    )


def get_accepted_records(
    records_df: DataFrame, outcomes_df: DataFrame, severity: Severity
) -> DataFrame:
    """Return the records of accepted files, excluding invalid records if the severity is `DROP`."""
    filtered_df = (
        records_df.filter(~has_violations())
        if severity == Severity.DROP
        else records_df
    )
    return join_null_safe(
        filtered_df.drop("unreadable", VIOLATIONS_COLUMN),
        get_accepted_files(outcomes_df),
        ["file_path"],
    )


def load_pending_files(load: Load, run: RunContext, inbox: Inbox) -> DataFrame:
    """Resume any interrupted batches, then load the job's pending files. Returns the outcome of each file."""
    batch_ids = resume_interrupted_batches(load, run, inbox)
    return read_outcomes(
        run, batch_ids + load_files(load, run, inbox, inbox.waiting(run))
    )


def resume_interrupted_batches(load: Load, run: RunContext, inbox: Inbox) -> list[str]:
    """Complete the resumable batches left open by a previous run and return their IDs."""
    open_batch_ids = storage.names(run.spark, f"{run.progress_folder}/open")
    batch_ids = [
        batch_id for batch_id in open_batch_ids if _prepare_batch_resume(run, batch_id)
    ]
    for batch_id in batch_ids:
        load_batch(load, run, inbox, batch_id)
    return batch_ids


def load_files(
    load: Load, run: RunContext, inbox: Inbox, files_df: DataFrame
) -> list[str]:
    """Load the pending files that match the job in batches, and return the batch IDs."""
    files_df = files_df.filter(load.takes(col("file_path"), run.job))
    batch_ids = []
    remaining_df = files_df
    claimed_count = load.max_files
    while claimed_count == load.max_files:
        batch_id = f"{run.stamp}-{uuid.uuid4().hex[:12]}"
        if claimed_count := claim_files(load, run, batch_id, remaining_df):
            load_batch(load, run, inbox, batch_id)
            batch_ids.append(batch_id)
        if claimed_count == load.max_files:
            remaining_df = files_df.join(
                read_outcomes(run, batch_ids), "file_path", "left_anti"
            )
    return batch_ids


def claim_files(load: Load, run: RunContext, batch_id: str, files_df: DataFrame) -> int:
    """Open a batch with up to `max_files` of the oldest files, if there are any, and return the file count.

    Persisting the file list first keeps files that arrive during an interruption out of a partially delivered batch.
    """
    with storage.draft(run.spark, run.progress_folder) as temp_path:
        files_df.orderBy(ARRIVAL_ORDER).limit(load.max_files).write.parquet(
            f"{temp_path}/files"
        )
        claimed_count = (
            run.spark.read.schema(FILES_SCHEMA)
            .parquet(f"{temp_path}/files")
            .coalesce(1)
            .count()
        )
        if claimed_count:
            storage.move(run.spark, temp_path, _open_batch_path(run, batch_id))
    return claimed_count


def load_batch(load: Load, run: RunContext, inbox: Inbox, batch_id: str) -> None:
    """Load the batch's claimed files, skipping any steps that a previous attempt completed."""
    spark = run.spark
    run_log = run.exchange.run_log
    batch_path = _open_batch_path(run, batch_id)
    files_df = spark.read.schema(FILES_SCHEMA).parquet(f"{batch_path}/files")
    with run_log.run(
        spark, run.job, "load", run.trigger
    ) as logged_run, intermediate_scope(spark):
        run_log.record_files(logged_run, files_df, lit(PROCESSING), lit(None))
        try:
            if not storage.exists(spark, f"{batch_path}/delivered"):
                # The claimed files already satisfy this filter, but it enables predicate pushdown to a landing table.
                lines_df = inbox.lines(files_df, load.layout).filter(
                    load.takes(col("file_path"), run.job)
                )
                _validate_and_deliver(load, run, batch_id, files_df, lines_df)
                storage.write_text(spark, f"{batch_path}/delivered")
            outcomes_df = spark.read.schema(OUTCOME_SCHEMA).parquet(
                f"{batch_path}/outcomes"
            )
            inbox.retire(run, get_accepted_files(outcomes_df), batch_id)
        except Exception as error:
            run_log.record_files(
                logged_run, files_df, lit(FAILURE), lit(format_error(error))
            )
            raise
        run_log.record_files(logged_run, outcomes_df, col("status"), col("message"))
        storage.move(spark, batch_path, _finished_batch_path(run, batch_id))


def read_outcomes(run: RunContext, batch_ids: Sequence[str] | None = None) -> DataFrame:
    """Read the per-file outcomes of the given batches, defaulting to all of the job's finished batches."""
    if batch_ids is None:
        batch_ids = storage.names(run.spark, f"{run.progress_folder}/finished")
    outcome_paths = [
        f"{_finished_batch_path(run, batch_id)}/outcomes" for batch_id in batch_ids
    ]
    return run.spark.read.schema(OUTCOME_SCHEMA).parquet(*outcome_paths)


def _prepare_batch_resume(run: RunContext, batch_id: str) -> bool:
    """Return whether an interrupted batch should be resumed, moving it to `abandoned` if not.

    A batch interrupted before validation finished has delivered nothing. Abandoning it allows an unreadable file to be
    repaired or removed before the files are claimed again.
    """
    if storage.exists(run.spark, f"{_open_batch_path(run, batch_id)}/outcomes"):
        return True
    storage.replace(
        run.spark,
        _open_batch_path(run, batch_id),
        f"{run.progress_folder}/abandoned/{batch_id}",
    )
    return False


def _finished_batch_path(run: RunContext, batch_id: str) -> str:
    return f"{run.progress_folder}/finished/{batch_id}"


def _open_batch_path(run: RunContext, batch_id: str) -> str:
    return f"{run.progress_folder}/open/{batch_id}"


def _validate_and_deliver(
    load: Load, run: RunContext, batch_id: str, files_df: DataFrame, lines_df: DataFrame
) -> None:
    spark = run.spark
    batch_path = _open_batch_path(run, batch_id)
    records_df = materialize(validate_records(lines_df, load), bulk=True)
    feed_cols = get_feed_columns(records_df)
    storage.publish_once(
        spark,
        f"{batch_path}/outcomes",
        compute_file_outcomes(files_df, records_df, load).write.parquet,
    )
    outcomes_df = spark.read.schema(OUTCOME_SCHEMA).parquet(f"{batch_path}/outcomes")
    accepted_file_count, invalid_record_count = outcomes_df.agg(
        count_if(col("status") == SUCCESS), F.sum("offenders")
    ).first()
    report_path = run.exception_path(f"validation_{batch_id}.csv")
    if (load.rules or invalid_record_count) and not storage.exists(spark, report_path):
        write_violations(
            records_df, report_path, [*feed_cols, "file_path", "original_index"]
        )
    if accepted_file_count:
        accepted_df = get_accepted_records(records_df, outcomes_df, load.severity)
        delivery = Delivery(
            accepted_df,
            feed_cols,
            batch_id,
            run.env,
            run.time,
            get_accepted_files(outcomes_df),
        )
        deliver(delivery, load.targets, f"{batch_path}/receipts")
