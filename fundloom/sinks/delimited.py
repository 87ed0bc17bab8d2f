"""Delimited text in the dialect consumers expect: minimal quoting, doubled quotes, no trimming, nulls as empty."""

import csv
import io
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from fundloom import storage
from fundloom.functions.names import quoted
from fundloom.operators.columns import rename_by_position

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Matches floating-point numbers as serialized by Spark.
SERIALIZED_FLOAT_PATTERN = r"-?(?:\d+(?:\.\d+)?(?:E[-+]?\d+)?|Infinity)"


@dataclass(frozen=True)
class Dialect:
    """Format options for delimited files.

    `header` is a boolean or a sequence of replacement column names. If enabled, it is written to every part file.
    Records may span lines, so part files are not splittable. `rows_per_file` keeps each small enough for one task.
    """

    separator: str = ","
    header: bool | Sequence[str] = True
    rows_per_file: int = 1_000_000
    timestamp_format: str = TIMESTAMP_FORMAT

    def options(self) -> dict[str, object]:
        return {
            "sep": self.separator,
            "header": bool(self.header),
            "escape": '"',
            "lineSep": "\n",
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
            "timestampFormat": f"{self.timestamp_format}XXX",
            "timestampNTZFormat": self.timestamp_format,
        }

    def header_line(self, columns: Sequence[str]) -> str:
        """Return the contents of a file with no rows: the header line, or an empty string if headers are disabled."""
        buffer = io.StringIO()
        if self.header:
            column_names = columns if self.header is True else self.header
            csv.writer(
                buffer, delimiter=self.separator[0], lineterminator="\n"
            ).writerow(column_names)
        return buffer.getvalue().replace(self.separator[0], self.separator)


CSV = Dialect()


def write_delimited(
    rows: DataFrame,
    path: str,
    dialect: Dialect = CSV,
    *,
    columns: Sequence[str] | None = None,
    order: Sequence[str] = (),
    folder_by: Sequence[str] = (),
    block: Column | None = None,
) -> None:
    """Write `columns` (default: all) to a new directory of UTF-8 part files, optionally partitioned by `folder_by`.

    With `order`, reading each directory's part files in name order returns the rows sorted by those columns. Rows with
    the same `block` value are written by the same task; `block` must be non-decreasing in the sort order.
    """
    if order:
        # Each directory has a fixed write cost regardless of row count, so stop AQE from coalescing partitions by size.
        num_partitions_arg = (
            [int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))]
            if folder_by
            else []
        )
        range_keys = [*folder_by, *order] if block is None else [*folder_by, block]
        rows = rows.repartitionByRange(
            *num_partitions_arg, *range_keys
        ).sortWithinPartitions(*folder_by, *order)
    data_columns = [name for name in columns or rows.columns if name not in folder_by]
    rows = rows.select(*folder_by, *map(quoted, data_columns))
    if not isinstance(dialect.header, bool):
        rows = rename_by_position(rows, [*folder_by, *dialect.header])
    # The writer quotes a first field that starts with the comment character, so use a character that is quoted anyway.
    options = {
        "emptyValue": "",
        "comment": '"',
        "maxRecordsPerFile": dialect.rows_per_file,
    }
    if len(data_columns) == 1:
        # Quote empty values in single-column output, because a blank line is not read as a record.
        column_name = quoted(rows.columns[-1])
        rows = rows.selectExpr(
            *folder_by, f"coalesce(cast({column_name} AS string), '') AS {column_name}"
        )
        options["emptyValue"] = '""'
    rows.write.options(**dialect.options(), **options).partitionBy(*folder_by).csv(path)
    storage.pad_part_numbers(rows.sparkSession, path, len(folder_by))


def publish_delimited(
    rows: DataFrame, path: str, dialect: Dialect = CSV, **arrangement: Sequence[str]
) -> None:
    """Stage output with `write_delimited`, then publish it atomically to `path`. Any replaced output is retained."""
    storage.publish(
        rows.sparkSession,
        path,
        lambda staging_dir: write_delimited(rows, staging_dir, dialect, **arrangement),
    )


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str, dialect: Dialect = CSV
) -> DataFrame:
    """Read files written by `write_delimited`. All values round-trip, except that empty strings become null."""
    # `charToEscapeQuoteEscaping` defaults to NUL, which would make the parser drop a NUL that follows a quote.
    reader = spark.read.options(
        **dialect.options(), multiLine=True, charToEscapeQuoteEscaping='"'
    )
    return reader.schema(schema).csv(storage.literal_path(path))
