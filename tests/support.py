"""Test helpers for building small inputs and comparing results."""

import csv
import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from fundloom.plans.targets import Delivery
from fundloom.sources.tables import SCHEMAS, table_path

# Disable partition coalescing and automatic broadcast joins so that small inputs behave like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping] = ()
) -> DataFrame:
    """Create a DataFrame from tuples or mappings (missing columns are null). `schema` is DDL or a table name."""
    struct = DataType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples, sorted nulls first. Floats are compared last because they may differ slightly."""

    def sort_key(row: tuple) -> list:
        exact = [
            (
                (True, value)
                if value is not None and not isinstance(value, float)
                else (False, 0)
            )
            for value in row
        ]
        return exact + [
            (True, value) if isinstance(value, float) else (False, 0) for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def run_sql(books_path: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the source tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(books_path, name)}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal ignoring order. Floats are compared with a tolerance, other values exactly."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, books_path: str, sql: str) -> None:
    columns, expected = run_sql(books_path, sql)
    assert df.columns == columns, f"{df.columns} instead of {columns}"
    assert_same_rows(df.collect(), expected)


def write_file(folder: str | Path, name: str, *lines: str) -> None:
    path = Path(folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def list_visible_names(folder: str | Path) -> list[str]:
    return sorted(path.name for path in Path(folder).glob("[!._]*"))


def read_part_files(folder: str | Path) -> list[str]:
    """Return the text of each part file in a folder, ordered by file name."""
    return [part.read_bytes().decode() for part in sorted(Path(folder).glob("part-*"))]


def read_csv_records(folder: str | Path, separator: str = ",") -> list[list[str]]:
    """Parse a folder's part files with Python's CSV reader, skipping the header of each file."""
    records = []
    for part in sorted(Path(folder).glob("part-*")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            records += list(csv.reader(csv_file, delimiter=separator))[1:]
    return records


class FailOnceTarget:
    """A fake target that raises ConnectionError on the first delivery attempt."""

    def __init__(self) -> None:
        self.attempts = 0

    def receive(self, delivery: Delivery) -> None:
        self.attempts += 1
        if self.attempts == 1:
            raise ConnectionError("target is down")


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
