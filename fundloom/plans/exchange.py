"""The directory layout that applications use to exchange files, and the context of a job run."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from fundloom.plans.run_log import RunLog

STAGING_TIMESTAMP_FORMAT = "%Y-%m-%d-%H-%M-%S-%f"


@dataclass(frozen=True)
class Exchange:
    """Directory layout under `root`, with `input`, `archive`, `exception` and `progress` folders per application."""

    root: str

    @property
    def run_log(self) -> RunLog:
        return RunLog(f"{self.root}/run_log")

    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def delivery_path(self, name: str) -> str:
        return f"{self.root}/deliveries/{name}"

    def input_folder(self, app: str) -> str:
        return f"{self.root}/{app}/input"

    def archive_folder(self, app: str, job_name: str) -> str:
        return f"{self.root}/{app}/archive/{job_name}/input"

    def exception_folder(self, app: str) -> str:
        return f"{self.root}/{app}/exception"

    def progress_folder(self, app: str, job_name: str) -> str:
        return f"{self.root}/{app}/progress/{job_name}"


@dataclass(frozen=True)
class RunContext:
    """Runtime context for a job's sources and targets. `time` is in UTC."""

    spark: SparkSession
    exchange: Exchange
    app: str
    job: str
    env: str
    time: datetime
    trigger: str = "manual"

    @property
    def stamp(self) -> str:
        return self.time.strftime(STAGING_TIMESTAMP_FORMAT)

    @property
    def archive_folder(self) -> str:
        return self.exchange.archive_folder(self.app, self.job)

    @property
    def progress_folder(self) -> str:
        return self.exchange.progress_folder(self.app, self.job)

    def exception_path(self, report_name: str) -> str:
        return f"{self.exchange.exception_folder(self.app)}/{self.job}_{report_name}"
