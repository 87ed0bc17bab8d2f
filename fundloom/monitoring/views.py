"""Summary views of the file store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fundloom.functions import paths
from fundloom.sources.listing import build_manifest
from fundloom.sources.tables import read_table


def files_per_job(spark: SparkSession, books: str) -> DataFrame:
    """Return the file count and latest staging timestamp per application, area and job (parsed from file names)."""
    return (
        build_manifest(read_table(spark, books, "stored_files"))
        .groupBy("app", paths.extract_subfolder(col("file_path")).alias("area"), "job")
        .agg(count("*").alias("files"), F.max("staged_at").alias("last_staged_at"))
    )
