"""Outputs partitioned by environment and by run date plus an offset."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, lit
from pyspark.sql.types import StructType

from fundloom import storage
from fundloom.placeholders import validate_environment


@dataclass(frozen=True)
class DatePartitionedOutput:
    """Parquet partitions at `<root>/env=<env>/date_stamp=<run date + offset_days>`. Replaced ones are retained."""

    root: str
    env: str
    date_format: str = "yyyyMMdd"
    offset_days: int = 0

    def __post_init__(self) -> None:
        validate_environment(self.env)
        if set(self.date_format) - set("yMd-_."):
            raise ValueError(
                f"The date format {self.date_format!r} may only hold y, M, d, '-', '_' and '.'"
            )

    def write(self, df: DataFrame, run_date: date) -> None:
        """Overwrite the partition for `run_date` with `df`, even if it is empty. Other partitions are unaffected."""
        spark = df.sparkSession
        date_stamp = spark.range(1).select(self._stamp(lit(run_date))).first()[0]
        storage.publish(
            spark, f"{self._folder}/date_stamp={date_stamp}", df.write.parquet
        )

    def backfill(self, df: DataFrame, run_date: Column) -> None:
        """Write multiple date partitions in one pass, assigning each row to a partition by `run_date`.

        No shuffle is needed: historical data is roughly clustered by date, so each task writes only a few partitions.
        """
        spark = df.sparkSession
        dated_df = df.withColumn("date_stamp", self._stamp(run_date))
        with storage.draft(spark, self._folder) as staging_dir:
            dated_df.write.partitionBy("date_stamp").parquet(staging_dir)
            for partition in storage.names(spark, staging_dir):
                storage.replace(
                    spark, f"{staging_dir}/{partition}", f"{self._folder}/{partition}"
                )

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read all current date partitions using `schema`, adding `env` and `date_stamp` as string columns."""
        full_schema = (
            StructType(list(schema)).add("env", "string").add("date_stamp", "string")
        )
        return (
            spark.read.schema(full_schema)
            .option("basePath", self.root)
            .parquet(self._folder)
        )

    @property
    def _folder(self) -> str:
        return f"{self.root}/env={self.env}"

    def _stamp(self, run_date: Column) -> Column:
        return F.date_format(date_add(run_date, self.offset_days), self.date_format)
