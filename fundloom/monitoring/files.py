"""Monitoring reports built from a file store listing."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from fundloom.functions import paths
from fundloom.functions.dates import epoch
from fundloom.functions.text import decode_text, detect_encoding
from fundloom.operators.columns import union_by_name
from fundloom.operators.ordering import with_next_event, with_row_index
from fundloom.plans.run_log import SUCCESS
from fundloom.sources.delimited import filter_data_lines
from fundloom.sources.listing import build_manifest

# Matches a file name's date suffix: an underscore, a year, a hyphen and the rest of the last path segment.
DATE_SUFFIX_PATTERN = r"_\d{4}-[^/]*\z"
INPUT_EXTENSIONS = ("csv", "txt")
DEFAULT_RETENTION_COUNT = 180


def get_latest_files(files: DataFrame, extension: str = "csv") -> DataFrame:
    """Return the last modified file per `feed` (the path minus its date suffix), breaking ties by the smaller path."""
    path = col("file_path")
    age = (epoch() - col("last_modified")).alias("age")
    return (
        files.filter(path.endswith(f".{extension}") & path.rlike(DATE_SUFFIX_PATTERN))
        .groupBy(regexp_replace(path, DATE_SUFFIX_PATTERN, "").alias("feed"))
        .agg(
            F.min(struct(age, path))["file_path"].alias("file_path"),
            F.max("last_modified").alias("last_modified"),
            F.count("*").alias("files"),
        )
    )


def flag_expired_files(
    files: DataFrame, retention_count: int = DEFAULT_RETENTION_COUNT
) -> DataFrame:
    """Rank each archive folder's files newest first and flag those beyond `retention_count` as `expired`.

    No files are deleted.
    """
    path = col("file_path")
    archived_df = files.filter(
        (paths.extract_subfolder(path) == "archive") & ~path.endswith("/")
    )
    archived_df = archived_df.select(
        path, paths.folder_of(path).alias("folder"), "last_modified"
    )
    ranked_df = with_row_index(
        archived_df, "place", ["folder"], [desc("last_modified"), "file_path"]
    )
    return ranked_df.withColumns(
        {"age_rank": col("place") + 1, "expired": col("place") >= retention_count}
    ).drop("place")


def compute_load_latency(files: DataFrame, run_log: DataFrame) -> DataFrame:
    """Match each input file to its job's first successful load at or after arrival, and compute the wait in seconds.

    Files and loads are unioned into one timeline per job, which avoids comparing each file with every run.
    """
    arrivals = build_manifest(files, keyword="/input/").selectExpr(
        "job", "last_modified AS moment", "false AS is_load", "file_path"
    )
    loads = run_log.filter(
        (col("logger") == "load") & (col("return_status") == SUCCESS)
    ).selectExpr(
        "process_id AS job", "update_timestamp AS moment", "true AS is_load", "run_id"
    )
    order_by = ["moment", "is_load", "run_id", "file_path"]
    timeline = with_next_event(
        union_by_name([arrivals, loads]), "next_load", ["job"], order_by, col("is_load")
    )
    return timeline.filter("NOT is_load").selectExpr(
        "file_path",
        "job",
        "moment AS last_modified",
        "next_load.run_id",
        # Unlike timestampdiff, subtraction is unaffected by DST transitions in the session time zone.
        "(next_load.moment - moment) div INTERVAL 1 SECOND AS wait_seconds",
    )


def count_pending_records(
    files: DataFrame, lines: DataFrame, header_lines: Mapping[str, int]
) -> DataFrame:
    """Return the number of `records` and an `is_empty` flag for each pending input file.

    `header_lines` maps path substrings to header line counts. The first matching key is used, and the default is 1.
    """
    path = col("file_path")
    header_count = coalesce(
        *(
            when(path.contains(keyword), count)
            for keyword, count in header_lines.items()
        ),
        lit(1),
    )
    record_counts = filter_data_lines(lines, header_count).groupBy("file_path").count()
    pending_df = files.filter(
        (paths.extract_subfolder(path) == "input")
        & paths.extension_of(path).isin(*INPUT_EXTENSIONS)
    )
    return pending_df.join(record_counts, "file_path", "left").select(
        path,
        zeroifnull("count").alias("records"),
        col("count").isNull().alias("is_empty"),
    )


def decode_contents(files: DataFrame) -> DataFrame:
    """Return the `encoding` and `decoded` text of each file with non-null content. Both are null if detection fails."""
    content = col("content")
    with_encoding_df = files.filter(content.isNotNull()).withColumn(
        "encoding", detect_encoding(content)
    )
    return with_encoding_df.select(
        "file_path", "encoding", decode_text(content, col("encoding")).alias("decoded")
    )
