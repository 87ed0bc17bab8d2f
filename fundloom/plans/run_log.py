"""The run log, which records each run as PROCESSING and then as SUCCESS or FAILURE with a message.

The log is an append-only folder of JSON Lines files, so concurrent jobs never contend for a row. Run-level events are
written without a Spark job, so a failure can be recorded even when no executors are available.
"""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from fundloom import storage
from fundloom.operators.groups import get_latest_rows

PROCESSING = "PROCESSING"
SUCCESS = "SUCCESS"
FAILURE = "FAILURE"

EVENT_SCHEMA = """
    run_id bigint, process_id string, logger string, trigger_type string,
    return_status string, return_message string, update_timestamp timestamp_ntz, file_path string
"""

# Matches secrets in connection strings: named properties, `//user:secret@host` and `:user/secret@host`.
SECRET_PATTERN = re.compile(
    r"(?i)((?:password|pwd|secret|token)\w*\s*=\s*)(?:\{[^}]*\}|[^;&\s]+)|(//[^/:@\s]+:|:\w+/)[^@\s]+(?=@)"
)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def redact_secrets(message: str) -> str:
    """Redact secrets from any connection strings in an error message."""
    return SECRET_PATTERN.sub(lambda match: f"{match[1] or match[2]}***", message)


@dataclass(frozen=True)
class LoggedRun:
    run_id: int
    process_id: str
    logger: str
    trigger_type: str


@dataclass(frozen=True)
class RunLog:
    path: str

    @contextmanager
    def run(
        self, spark: SparkSession, job_name: str, stage: str, trigger: str = "manual"
    ) -> Iterator[LoggedRun]:
        """Log the start and outcome of the enclosed block. Exceptions are logged and re-raised."""
        logged_run = LoggedRun(uuid.uuid4().int >> 65, job_name, stage, trigger)
        self._record(spark, logged_run, PROCESSING, None)
        try:
            yield logged_run
        except Exception as error:
            self._record(spark, logged_run, FAILURE, format_error(error))
            raise
        self._record(spark, logged_run, SUCCESS, SUCCESS)

    def record_files(
        self,
        logged_run: LoggedRun,
        files_df: DataFrame,
        status: Column,
        message: Column,
    ) -> None:
        """Log a status for each `file_path` in `files_df`, under its own run ID derived from `logged_run`."""
        events_df = files_df.select(
            xxhash64(lit(logged_run.run_id), "file_path")
            .bitwiseAND(2**63 - 1)
            .alias("run_id"),
            lit(logged_run.process_id).alias("process_id"),
            lit(logged_run.logger).alias("logger"),
            lit(logged_run.trigger_type).alias("trigger_type"),
            status.alias("return_status"),
            message.cast("string").alias("return_message"),
            lit(utc_now().isoformat()).alias("update_timestamp"),
            "file_path",
        )
        storage.publish_once(
            files_df.sparkSession, self._new_entry(), events_df.write.json
        )

    def events(self, spark: SparkSession) -> DataFrame:
        """Read all log events. `file_path` is null for run-level events."""
        return spark.read.schema(EVENT_SCHEMA).json(self.path, recursiveFileLookup=True)

    def runs(self, spark: SparkSession) -> DataFrame:
        """Return the latest status of each run, in the schema expected by the `monitoring` reports."""
        return get_latest_rows(
            self.events(spark),
            ["run_id"],
            [col("return_status") != PROCESSING, "update_timestamp"],
        )

    def _record(
        self,
        spark: SparkSession,
        logged_run: LoggedRun,
        status: str,
        message: str | None,
    ) -> None:
        status_fields = {
            "return_status": status,
            "return_message": message,
            "update_timestamp": utc_now().isoformat(),
        }
        storage.write_text(
            spark,
            f"{self._new_entry()}.json",
            json.dumps(asdict(logged_run) | status_fields) + "\n",
        )

    def _new_entry(self) -> str:
        return f"{self.path}/{utc_now():%Y-%m-%d}/{uuid.uuid4().hex}"


def format_error(error: Exception) -> str:
    return redact_secrets(f"{type(error).__name__}: {error}")
