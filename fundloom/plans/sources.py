"""Data sources for extract jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundloom import storage
from fundloom.functions import paths
from fundloom.functions.names import quoted
from fundloom.functions.text import is_full_match
from fundloom.operators.groups import get_latest_rows
from fundloom.placeholders import (
    render_path,
    render_query,
    split_on_placeholders,
    escape_braces,
    name_pattern_to_regex,
)
from fundloom.plans.exchange import RunContext
from fundloom.plans.inbox import ARRIVAL_ORDER, Inbox
from fundloom.plans.scripts import Script, resolve_script_text
from fundloom.sources.delimited import (
    Layout,
    discover_fields,
    parse_records,
    skip_preamble_lines,
)
from fundloom.sources.jdbc import Database, Slices
from fundloom.sources.responses import parse_responses
from fundloom.sources.tables import SCHEMAS, table_path


def run_query_with_tables(
    spark: SparkSession, sql: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a query with `tables` exposed as named CTEs, avoiding temp views that could collide with other jobs."""
    if not tables:
        return spark.sql(sql)
    ctes = ", ".join(
        f"{quoted(name)} AS (SELECT * FROM {{table_{i}}})"
        for i, name in enumerate(tables)
    )
    relations = {f"table_{i}": df for i, df in enumerate(tables.values())}
    query = escape_braces(sql).strip().removesuffix(";")
    return spark.sql(f"WITH {ctes} SELECT * FROM ({query}\n)", **relations)


class Source(Protocol):
    def read(self, context: RunContext) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetSource:
    """Read a Parquet file or directory. The path may contain `[env]`."""

    path: str
    schema: str | None = None

    @classmethod
    def of_books(cls, data_dir: str, table: str) -> "ParquetSource":
        return cls(table_path(data_dir, table), SCHEMAS[table])

    def read(self, context: RunContext) -> DataFrame:
        return context.spark.read.load(
            render_path(self.path, context.env, context.stamp), "parquet", self.schema
        )


@dataclass(frozen=True)
class QuerySource:
    """Run a Spark SQL query over catalog tables and query-scoped `tables`, substituting `[ENV]` or `{ENV}`."""

    sql: str | Script
    tables: Mapping[str, Source] = field(default_factory=dict)

    def read(self, context: RunContext) -> DataFrame:
        tables = {
            render_query(name, context.env): source.read(context)
            for name, source in self.tables.items()
        }
        return run_query_with_tables(
            context.spark,
            render_query(
                resolve_script_text(context.spark, self.sql, context.env), context.env
            ),
            tables,
        )


@dataclass(frozen=True)
class DatabaseSource:
    """Run a query in a relational database, substituting `[ENV]` or `{ENV}`."""

    database: Database
    sql: str | Script
    slices: Slices | None = None
    fetch_size: int = 10_000

    def read(self, context: RunContext) -> DataFrame:
        sql = resolve_script_text(context.spark, self.sql, context.env)
        return self.database.query(
            context.spark,
            sql,
            context.env,
            slices=self.slices,
            fetch_size=self.fetch_size,
        )


@dataclass(frozen=True)
class FileSource:
    """Read records from delimited files, adding `file_path` and a 0-based `row_index` within each file.

    Selects files whose path contains `keyword` and whose name matches `name_pattern`; `newest_only` keeps just the
    latest. If the layout defines no fields, column names come from the headers and types are inferred from the data.
    `header_row` overrides the layout and gives the header's 0-based index among each file's non-empty lines.
    """

    inbox: Inbox
    layout: Layout = field(default_factory=Layout)
    keyword: str = ""
    name_pattern: str | None = None
    newest_only: bool = False
    header_row: int | None = None

    def read(self, context: RunContext) -> DataFrame:
        path, layout = col("file_path"), self.layout
        path_filter = path.contains(self.keyword)
        glob_pattern = (
            f"*{storage.literal_path(self.keyword)}*" if self.keyword else "[!_.]*"
        )
        if self.name_pattern:
            path_filter &= is_full_match(
                paths.extract_file_name(path), name_pattern_to_regex(self.name_pattern)
            )
            glob_pattern = "*".join(
                map(storage.literal_path, split_on_placeholders(self.name_pattern))
            )
        files_df = self.inbox.waiting(context).filter(path_filter)
        if self.newest_only:
            files_df = get_latest_rows(files_df, [], ARRIVAL_ORDER).dropna(
                subset="file_path"
            )
            glob_pattern = None
        # `files_df` is already filtered, but only an explicit predicate is pushed down to the scan of a lines table.
        lines_df = self.inbox.lines(files_df, layout, glob_pattern).filter(path_filter)
        if self.header_row is not None:
            lines_df = skip_preamble_lines(lines_df, self.header_row)
            layout = replace(layout, header_lines=1)
        if not layout.fields:
            layout = replace(
                layout,
                fields=discover_fields(lines_df, layout, infer=True),
                by_name=layout.header_lines > 0,
            )
        return parse_records(lines_df, layout, index="row_index").drop("line_no")


@dataclass(frozen=True)
class ResponseSource:
    """Flatten landed JSON responses into records. Malformed responses are written to the exception directory."""

    responses: Source
    record_schema: str
    separator: str = "."
    report: str = "unreadable_responses"

    def read(self, context: RunContext) -> DataFrame:
        records_df, malformed_df = parse_responses(
            self.responses.read(context), self.record_schema, self.separator
        )
        report_path = context.exception_path(f"{self.report}_{context.stamp}.parquet")
        storage.publish(context.spark, report_path, malformed_df.write.parquet)
        return records_df
