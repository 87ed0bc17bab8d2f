"""Job definition and entry points. A job runs an extract, a load, or both with a staged file in between."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fundloom.operators.columns import union_by_name
from fundloom.placeholders import validate_environment
from fundloom.plans.exchange import Exchange, RunContext
from fundloom.plans.extract import Extract, stage_extract
from fundloom.plans.inbox import FolderInbox, Inbox
from fundloom.plans.load import Load, load_pending_files, read_outcomes
from fundloom.plans.run_log import utc_now


@dataclass(frozen=True)
class Job:
    """A named job belonging to the application `app`, with optional extract and load stages."""

    app: str
    name: str
    extract: Extract | None = None
    load: Load | None = None

    def load_stage(self) -> Load:
        """Return the load stage, with its layout adapted to the extract's dialect if the job has an extract."""
        if self.load is None:
            raise ValueError(f"The job {self.name} has no load")
        return (
            replace(self.load, layout=self.extract.staged_layout(self.load.layout))
            if self.extract
            else self.load
        )

    def start(
        self,
        spark: SparkSession,
        exchange: Exchange,
        env: str,
        run_time: datetime | None,
        trigger: str = "manual",
    ) -> RunContext:
        """Create a run context for `run_time`, which defaults to now. Naive datetimes are treated as UTC."""
        if run_time and run_time.tzinfo:
            run_time = run_time.astimezone(UTC).replace(tzinfo=None)
        return RunContext(
            spark,
            exchange,
            self.app,
            self.name,
            validate_environment(env),
            run_time or utc_now(),
            trigger,
        )


def run_extract(
    spark: SparkSession,
    job: Job,
    exchange: Exchange,
    env: str,
    run_time: datetime | None = None,
    *,
    trigger: str = "manual",
) -> str:
    """Stage the job's extract in its application's input folder, and return the staged path."""
    if job.extract is None:
        raise ValueError(f"The job {job.name} has no extract")
    return stage_extract(
        job.extract, job.start(spark, exchange, env, run_time, trigger)
    )


def run_load(
    spark: SparkSession,
    job: Job,
    exchange: Exchange,
    env: str,
    run_time: datetime | None = None,
    *,
    inbox: Inbox | None = None,
    trigger: str = "manual",
) -> DataFrame:
    """Load the job's files from `inbox`, by default its application's input folder. Returns each file's outcome."""
    inbox = inbox or FolderInbox(exchange.input_folder(job.app))
    return load_pending_files(
        job.load_stage(), job.start(spark, exchange, env, run_time, trigger), inbox
    )


def run_job(
    spark: SparkSession,
    job: Job,
    exchange: Exchange,
    env: str,
    run_time: datetime | None = None,
    *,
    inbox: Inbox | None = None,
    trigger: str = "manual",
) -> DataFrame:
    """Run the job's configured stages and return the outcome of each loaded file.

    Rerunning with the same `run_time` resumes after the last completed step.
    """
    if inbox and job.extract:
        raise ValueError(
            f"The job {job.name} loads what it has staged, and takes no other input"
        )
    run = job.start(spark, exchange, env, run_time, trigger)
    if job.extract:
        stage_extract(job.extract, run)
    if job.load:
        return load_pending_files(
            job.load_stage(), run, inbox or FolderInbox(exchange.input_folder(job.app))
        )
    return read_outcomes(run, [])


def load_arrivals(
    spark: SparkSession, jobs: Sequence[Job], exchange: Exchange, env: str
) -> DataFrame:
    """Route each pending file to its job by file name. Files that match none of `jobs` are left in place."""
    return union_by_name(
        [run_load(spark, job, exchange, env, trigger="file") for job in jobs]
    )
