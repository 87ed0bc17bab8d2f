"""Output targets for job results, and ordered delivery to multiple targets."""

import hashlib
import posixpath
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, md5

from fundloom import storage
from fundloom.functions import paths
from fundloom.functions.names import quoted
from fundloom.operators.columns import conform_to_schema, append_footer
from fundloom.operators.groups import get_latest_rows
from fundloom.operators.joins import join_null_safe, join_on_keys
from fundloom.operators.updates import (
    accumulate_by_key,
    update_by_key,
    apply_sequential_updates,
)
from fundloom.placeholders import (
    FILE_PLACEHOLDER,
    render_path,
    render_query,
    escape_braces,
)
from fundloom.plans.inbox import ARRIVAL_ORDER
from fundloom.plans.run_log import utc_now
from fundloom.plans.scripts import Script, resolve_script_text
from fundloom.session import materialize
from fundloom.sinks.delimited import CSV, Dialect, publish_delimited, write_delimited
from fundloom.sinks.external import CatalogTable, DatabaseTable
from fundloom.sinks.messages import render_html_tables, pack_envelopes
from fundloom.sinks.tables import PartitionedTable, StoredTable
from fundloom.sources.lines import line_block_id

ROW_ORDER = [*ARRIVAL_ORDER, "line_no"]
ENVELOPE_SCHEMA = "file_path string, batch_no bigint, messages bigint, envelope string"
REPORT_SCHEMA = "file_path string, page_no bigint, row_count bigint, body string"


@dataclass(frozen=True)
class Delivery:
    """A job result to write to targets. `label` is an idempotency key that stays the same across retries.

    `columns` lists the data columns. Rows read from input `files` also have the metadata columns `file_path`,
    `last_modified`, `line_no` and `original_index`. `notes` is a directory where a target can save state for a retry.
    """

    rows: DataFrame
    columns: Sequence[str]
    label: str
    env: str
    run_time: datetime = field(default_factory=utc_now)
    files: DataFrame | None = None
    notes: str | None = None

    def file_paths(self) -> list[str]:
        """Return the input file paths in arrival order. Safe to collect because each load limits its file count."""
        return [
            file.file_path
            for file in self.files.coalesce(1)
            .sortWithinPartitions(ARRIVAL_ORDER)
            .collect()
        ]

    def file_by_file(self) -> Iterator["Delivery"]:
        """Yield one delivery per input file, as if each file had been loaded separately."""
        for i, path in enumerate(self.file_paths()):
            rows_df, files_df = (
                df.filter(col("file_path") == path) for df in (self.rows, self.files)
            )
            yield replace(self, rows=rows_df, files=files_df, label=f"{self.label}-{i}")

    def rows_for(self, target_columns: Sequence[str]) -> DataFrame:
        """Select the data columns, plus any metadata columns named in `target_columns` (case-insensitive)."""
        selected_columns = {*self.columns, *map(str.lower, target_columns)}
        return self.rows.select(
            *(quoted(name) for name in self.rows.columns if name in selected_columns)
        )

    def text(self, script: str | Script) -> str:
        return resolve_script_text(self.rows.sparkSession, script, self.env)

    def sql(self, statement: str | Script, **relations: DataFrame) -> DataFrame:
        """Run a Spark SQL statement with `{rows}` bound to the job result and other `relations` bound by name."""
        query = escape_braces(
            render_query(self.text(statement), self.env), "rows", *relations
        )
        return self.rows.sparkSession.sql(query, rows=self.rows_for(()), **relations)


class Target(Protocol):
    """An output destination. Targets whose result depends on how rows are batched set `one_file_at_a_time` to true."""

    def receive(self, delivery: Delivery) -> None: ...


def deliver(delivery: Delivery, targets: Sequence[Target], marker_dir: str) -> None:
    """Write to each target in order, recording a success marker for each in `marker_dir`.

    A failure skips the remaining targets and does not roll back earlier ones. A rerun skips targets that already have
    a marker.
    """
    spark = delivery.rows.sparkSession
    for target_index, target in enumerate(targets):
        per_file = delivery.files is not None and getattr(
            target, "one_file_at_a_time", False
        )
        for batch in delivery.file_by_file() if per_file else [delivery]:
            marker_path = f"{marker_dir}/{batch.label}-{target_index}"
            if not storage.exists(spark, marker_path):
                target.receive(replace(batch, notes=f"{marker_path}-notes"))
                storage.write_text(spark, marker_path)


@dataclass(frozen=True)
class TableTarget:
    """Insert rows by column name. With `truncate`, overwrite the table, keeping only the last input file's rows."""

    table: StoredTable | CatalogTable | DatabaseTable
    truncate: bool = False

    def receive(self, delivery: Delivery) -> None:
        if self.truncate and delivery.files is not None:
            latest_path = (
                get_latest_rows(delivery.files, [], ARRIVAL_ORDER).first().file_path
            )
            delivery = replace(
                delivery, rows=delivery.rows.filter(col("file_path") == latest_path)
            )
        df = delivery.rows_for(self.table.definition(delivery.rows.sparkSession).names)
        if self.truncate:
            self.table.replace(df, delivery.label)
        elif isinstance(self.table, StoredTable) or delivery.notes is None:
            self.table.append(df, delivery.label)
        else:
            self.table.append(
                self._not_yet_appended(df, delivery.notes), delivery.label
            )

    def _not_yet_appended(self, df: DataFrame, state_dir: str) -> DataFrame:
        """Return the rows still to be appended to a table that does not track idempotency labels.

        The first attempt records the table's row count. If the count has changed on retry, only the missing rows are
        returned. Pre-existing rows identical to delivered ones can mask missing rows; the row counts then fail to
        reconcile and the delivery raises an error.
        """
        spark = df.sparkSession
        target_df = self.table.read(spark)
        count_markers = storage.names(spark, state_dir)
        current_count = target_df.count()
        if not count_markers:
            storage.write_text(spark, f"{state_dir}/{current_count}-rows")
            return df
        initial_count = int(count_markers[0].removesuffix("-rows"))
        if current_count == initial_count:
            return df
        columns = list(map(quoted, df.columns))
        missing_df = materialize(
            conform_to_schema(df, target_df.schema)
            .select(columns)
            .exceptAll(target_df.select(columns)),
            bulk=True,
        )
        unaccounted_count = (
            df.count() - missing_df.count() - (current_count - initial_count)
        )
        if unaccounted_count > 0:
            raise RuntimeError(
                f"An append to {self.table.name} was stopped, and {unaccounted_count} of its rows cannot be accounted for. "
                f"Restore the {initial_count} rows that the table had before, and run the job again"
            )
        return missing_df


@dataclass(frozen=True)
class RefreshTarget:
    """Truncate and load multiple applications at once, overwriting one partition of `table` per input directory."""

    table: PartitionedTable

    def receive(self, delivery: Delivery) -> None:
        partition_column = self.table.partition_column
        files_df = delivery.files.withColumn(
            partition_column, paths.folder_of(col("file_path"))
        )
        latest_files_df = get_latest_rows(
            files_df, [partition_column], ARRIVAL_ORDER
        ).select("file_path", partition_column)
        target_columns = self.table.definition(delivery.rows.sparkSession).names
        df = join_null_safe(delivery.rows, latest_files_df, ["file_path"]).select(
            *map(quoted, target_columns)
        )
        self.table.replace_partitions(df, delivery.label, also=latest_files_df)


@dataclass(frozen=True)
class FileTarget:
    """Write one directory of delimited files per input file, preserving row order. Replaced outputs are retained.

    In `path`, `[file]` is the input name, `[env]` the environment and `[datetime]` the run time shifted by
    `offset_days`. Without `[file]`, each input's output replaces the previous one. `index` prepends each row's source
    file and row index, and `footer` maps columns to the literal values of each output's footer row.
    """

    path: str
    dialect: Dialect = CSV
    index: bool = False
    footer: Mapping[str, str | None] | None = None
    time_format: str = "%Y%m%d_%H%M%S_%f"
    offset_days: int = 0

    def receive(self, delivery: Delivery) -> None:
        spark = delivery.rows.sparkSession
        columns = (
            ["file_path", "original_index", *delivery.columns]
            if self.index
            else delivery.columns
        )
        timestamp = (delivery.run_time + timedelta(days=self.offset_days)).strftime(
            self.time_format
        )
        path = render_path(self.path, delivery.env, timestamp).rstrip("/")
        if delivery.files is None:
            df = append_footer(delivery.rows, spark.range(1).drop("id"), self.footer)
            publish_delimited(
                df,
                path,
                self.dialect,
                columns=columns,
                order=["is_footer"] if self.footer else [],
            )
        else:
            self._publish_each_file(delivery, path, columns)

    def _publish_each_file(
        self, delivery: Delivery, path: str, columns: Sequence[str]
    ) -> None:
        """Stage all outputs in a hidden directory in one job, then move each into place. A rerun resumes the moves."""
        spark = delivery.rows.sparkSession
        # The run time changes on rerun, so put the pending directory under the static prefix of the path.
        static_prefix = (
            render_path(self.path, delivery.env, FILE_PLACEHOLDER)
            .rstrip("/")
            .partition(FILE_PLACEHOLDER)[0]
        )
        pending_dir = f"{posixpath.dirname(static_prefix) or '.'}/_pending/{_md5_hex(delivery.label + self.path)}"
        output_paths = {
            f"output_digest={_md5_hex(input_path)}": path.replace(
                FILE_PLACEHOLDER, input_path.replace("/", "%2F")
            )
            for input_path in delivery.file_paths()
        }

        def write_outputs(staging_dir: str) -> None:
            df = append_footer(
                delivery.rows,
                delivery.files.select("file_path"),
                self.footer,
                "line_no",
            )
            write_options = {
                "order": ["line_no"],
                "folder_by": ["output_digest"],
                "block": line_block_id(),
            }
            df = df.withColumn("output_digest", md5("file_path"))
            write_delimited(
                df, staging_dir, self.dialect, columns=columns, **write_options
            )
            for empty_partition in output_paths.keys() - storage.names(
                spark, staging_dir
            ):
                storage.write_text(
                    spark,
                    f"{staging_dir}/{empty_partition}/part-00000.csv",
                    self.dialect.header_line(columns),
                )

        storage.publish_once(spark, pending_dir, write_outputs)
        moves = [
            (f"{pending_dir}/{partition}", output_path)
            for partition, output_path in output_paths.items()
        ]
        for move_batch in (
            [moves] if FILE_PLACEHOLDER in path else ([move] for move in moves)
        ):
            storage.replace_all(spark, move_batch)


def _md5_hex(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


@dataclass(frozen=True)
class SqlTarget:
    """Run a Spark SQL statement with the result bound to the `{rows}` relation. Values are never inlined as SQL."""

    statement: str | Script

    one_file_at_a_time: ClassVar[bool] = True

    def receive(self, delivery: Delivery) -> None:
        delivery.sql(self.statement)


@dataclass(frozen=True)
class Assign:
    """Update `columns` on target rows that match on `keys`, using the latest change row for each key."""

    keys: Sequence[str]
    columns: Sequence[str]
    order: Sequence[str] = tuple(ROW_ORDER)

    def apply(self, target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return update_by_key(target_df, changes_df, self.keys, self.columns, self.order)


@dataclass(frozen=True)
class Accumulate:
    """Increment target rows that match on `keys`. `amounts` maps target columns to the change columns to add."""

    keys: Sequence[str]
    amounts: Mapping[str, str]

    def apply(self, target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return accumulate_by_key(target_df, changes_df, self.keys, self.amounts)


@dataclass(frozen=True)
class ConditionalUpdate:
    """Apply change rows sequentially, setting columns to SQL expressions when the `where` condition holds.

    In the expressions, `target` is the table row with all earlier changes applied and `change` is the incoming row.
    `keys` maps the table's join key columns to expressions over the change columns. If the change rows lack a key,
    the `links` lookup table supplies it through a join on their common columns.
    """

    keys: Mapping[str, str]
    assignments: Mapping[str, str]
    where: str = "true"
    links: DataFrame | None = None
    order: Sequence[str] = tuple(ROW_ORDER)

    def apply(self, target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        if self.links is not None:
            join_keys = [
                name for name in self.links.columns if name in changes_df.columns
            ]
            changes_df = join_on_keys(changes_df, self.links.distinct(), join_keys)
        keyed_df = changes_df.withColumns(
            {name: expr(expression) for name, expression in self.keys.items()}
        )
        return apply_sequential_updates(
            target_df,
            keyed_df,
            list(self.keys),
            self.assignments,
            self.where,
            self.order,
        )


@dataclass(frozen=True)
class StagedTarget:
    """Modify a table in three stages: `on_start`; then `updates`, else `execute`, else an insert; then `on_finish`.

    Each statement is a Spark SQL query returning the table's new contents, with `{target}` bound to its current
    contents and `{rows}` to the job result. All stages form one plan and one commit: the table is written once and is
    left unchanged if any stage fails. With any statement or multiple updates, input files are processed one at a time.
    """

    table: StoredTable
    on_start: str | Script | None = None
    updates: Sequence[Assign | Accumulate | ConditionalUpdate] = ()
    execute: str | Script | None = None
    on_finish: str | Script | None = None

    @property
    def one_file_at_a_time(self) -> bool:
        return bool(self.on_start or self.execute or self.on_finish or self.updates[1:])

    def receive(self, delivery: Delivery) -> None:
        spark = delivery.rows.sparkSession
        target_df = self.table.read(spark)
        schema = self.table.definition(spark)
        columns = [quoted(name) for name in schema.names]

        def apply_statement(statement: str | Script | None, df: DataFrame) -> DataFrame:
            return (
                conform_to_schema(
                    delivery.sql(statement, target=df).select(columns), schema
                )
                if statement
                else df
            )

        target_df = apply_statement(self.on_start, target_df)
        if self.updates:
            for update in self.updates:
                target_df = conform_to_schema(
                    update.apply(target_df, delivery.rows).select(columns), schema
                )
        elif self.execute:
            target_df = apply_statement(self.execute, target_df)
        else:
            target_df = target_df.unionByName(
                conform_to_schema(delivery.rows_for(schema.names), schema)
            )
        self.table.replace(apply_statement(self.on_finish, target_df), delivery.label)


@dataclass(frozen=True)
class MessageTarget:
    """Render each file's rows with an XML template and append envelopes of up to `batch_size` messages to an outbox."""

    path: str
    template: str | Script
    batch_size: int = 100
    transaction: str | None = None

    @property
    def outbox(self) -> StoredTable:
        return StoredTable(self.path, ENVELOPE_SCHEMA)

    def receive(self, delivery: Delivery) -> None:
        envelopes_df = pack_envelopes(
            delivery.rows,
            delivery.text(self.template),
            delivery.columns,
            by=["file_path"],
            index="original_index",
            batch_size=self.batch_size,
            transaction=self.transaction,
        )
        self.outbox.append(envelopes_df, delivery.label)


@dataclass(frozen=True)
class ReportTarget:
    """Render each file's rows as HTML tables of at most `rows_per_page` rows and append them to an outbox."""

    path: str
    row_template: str | Script
    rows_per_page: int = 1000

    @property
    def outbox(self) -> StoredTable:
        return StoredTable(self.path, REPORT_SCHEMA)

    def receive(self, delivery: Delivery) -> None:
        df = delivery.rows.select(
            *map(quoted, delivery.columns), "file_path", "original_index"
        )
        template = delivery.text(self.row_template)
        pages_df = render_html_tables(
            df, template, ["file_path"], ["original_index"], self.rows_per_page
        )
        self.outbox.append(pages_df, delivery.label)
