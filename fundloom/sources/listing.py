"""File listings as DataFrames with `file_path` and `last_modified` columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_add, unix_micros

from fundloom import storage
from fundloom.functions import paths
from fundloom.functions.dates import epoch
from fundloom.functions.text import is_full_match
from fundloom.placeholders import name_pattern_to_regex
from fundloom.sources.tables import UNLIMITED_FILE_AGE

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the non-empty files under `folder` by relative path. `content` is only read if it is used."""
    files_df = spark.read.format("binaryFile").load(
        storage.literal_path(folder), recursiveFileLookup=True
    )
    return _with_relative_paths(folder, files_df)


def stream_files(spark: SparkSession, folder: str, max_files: int) -> DataFrame:
    """Like `list_files`, but stream each path once, up to `max_files` per micro-batch, without opening any files."""
    storage.make_dirs(spark, folder)
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    reader = reader.options(
        maxFileAge=UNLIMITED_FILE_AGE,
        maxFilesPerTrigger=max_files,
        ignoreMissingFiles=True,
    )
    return _with_relative_paths(
        folder, reader.load(storage.literal_path(folder), recursiveFileLookup=True)
    ).drop("content")


def build_manifest(
    files_df: DataFrame,
    prefix: str = "",
    keyword: str = "",
    name_pattern: str | None = None,
) -> DataFrame:
    """Return the files under `prefix` whose path contains `keyword`, with metadata columns parsed from the path.

    `name_pattern` must match the whole file name; `[datetime]` and `[env]` are wildcards that match any text.
    """
    path = col("file_path")
    files_df = files_df.filter(
        path.startswith(prefix) & path.contains(keyword) & ~path.endswith("/")
    )
    if name_pattern:
        files_df = files_df.filter(
            is_full_match(
                paths.extract_file_name(path), name_pattern_to_regex(name_pattern)
            )
        )
    return files_df.select(
        path,
        paths.app_of(path).alias("app"),
        paths.extract_file_name(path).alias("file_name"),
        paths.extension_of(path).alias("extension"),
        paths.job_of(path).alias("job"),
        paths.staged_at(path).alias("staged_at"),
        "last_modified",
    )


def _with_relative_paths(folder: str, files_df: DataFrame) -> DataFrame:
    return files_df.select(
        paths.strip_uri_prefix(
            col("path"), storage.depth(files_df.sparkSession, folder)
        ).alias("file_path"),
        timestamp_add("MICROSECOND", unix_micros("modificationTime"), epoch()).alias(
            "last_modified"
        ),
        "content",
    )
