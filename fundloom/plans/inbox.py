"""Sources of pending input files: a folder, or a landing table of raw lines."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import left, lit

from fundloom import folders, storage
from fundloom.operators.joins import join_null_safe
from fundloom.plans.exchange import RunContext
from fundloom.sinks.tables import StoredTable
from fundloom.sources.delimited import Layout
from fundloom.sources.lines import read_lines

# The order in which files are applied when several are loaded together.
ARRIVAL_ORDER = ["last_modified", "file_path"]


class Inbox(Protocol):
    def waiting(self, run: RunContext) -> DataFrame:
        """Return the `file_path` and `last_modified` of each pending file."""

    def lines(
        self, files_df: DataFrame, layout: Layout, pattern: str | None = None
    ) -> DataFrame:
        """Read the lines of the given pending files.

        If set, the glob `pattern` must match all of them, and the result may include other matching files.
        """

    def retire(self, run: RunContext, files_df: DataFrame, batch_id: str) -> None:
        """Remove delivered files from the inbox. This operation is idempotent."""


@dataclass(frozen=True)
class FolderInbox:
    """An inbox backed by a folder whose entries are files or directories of part files.

    Processed entries are moved to the job's archive. Spark's reader needs explicit paths, so without a pattern `lines`
    collects the file names to the driver; the load's batch size limits how many.
    """

    folder: str

    def waiting(self, run: RunContext) -> DataFrame:
        return folders.list_entries(run.spark, self.folder)

    def lines(
        self, files_df: DataFrame, layout: Layout, pattern: str | None = None
    ) -> DataFrame:
        file_names = (
            None
            if pattern
            else [row.file_path for row in files_df.select("file_path").collect()]
        )
        read_options = {
            "header_lines": layout.header_lines,
            "multiline": layout.multiline,
            "separator": layout.separator,
        }
        lines_df = read_lines(
            files_df.sparkSession,
            self.folder,
            file_names,
            pattern=pattern,
            count_records=True,
            **read_options,
        )
        return (
            lines_df.filter(~left("file_path", lit(1)).isin(*storage.HIDDEN_PREFIXES))
            if pattern
            else lines_df
        )

    def retire(self, run: RunContext, files_df: DataFrame, batch_id: str) -> None:
        folders.move_entries(files_df, self.folder, run.archive_folder)


@dataclass(frozen=True)
class TableInbox:
    """An inbox backed by a landing table of raw lines. Processed files are tracked in the job's `retired` table.

    If `listing` is set, only listed files are pending, and it supplies their `last_modified`. Otherwise, files are
    processed in path order.
    """

    landed_lines: DataFrame
    listing: DataFrame | None = None

    def waiting(self, run: RunContext) -> DataFrame:
        files_df = get_distinct_files(self.landed_lines).join(
            _get_retired_files_table(run).read(run.spark), "file_path", "left_anti"
        )
        if self.listing is None:
            return files_df
        return files_df.drop("last_modified").join(
            self.listing.select("file_path", "last_modified"), "file_path"
        )

    def lines(
        self, files_df: DataFrame, layout: Layout, pattern: str | None = None
    ) -> DataFrame:
        return join_null_safe(
            self.landed_lines, files_df.select("file_path"), ["file_path"], "left_semi"
        )

    def retire(self, run: RunContext, files_df: DataFrame, batch_id: str) -> None:
        _get_retired_files_table(run).append(files_df.select("file_path"), batch_id)


def get_distinct_files(lines_df: DataFrame) -> DataFrame:
    """Return the distinct file paths in `lines_df`, with a null `last_modified`."""
    return (
        lines_df.select("file_path")
        .distinct()
        .withColumn("last_modified", lit(None).cast("timestamp_ntz"))
    )


def _get_retired_files_table(run: RunContext) -> StoredTable:
    return StoredTable(f"{run.progress_folder}/retired", "file_path string")
