"""Atomic, exactly-once writes to a relational database."""

import hashlib
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from fundloom.functions.names import quoted
from fundloom.operators.groups import get_latest_rows
from fundloom.placeholders import render_query
from fundloom.plans.scripts import Script
from fundloom.plans.targets import Accumulate, Assign, Delivery
from fundloom.sinks.external import DatabaseTable


@dataclass(frozen=True)
class DatabaseTarget:
    """A target that modifies a database table in three stages: `on_start`, the main write and `on_finish`.

    The main write applies `updates` if set, otherwise runs `execute` if set, and otherwise inserts the rows.

    Executors write the rows to a staging table, reduced to one change per key for updates. All stages then run in one
    transaction, which also records an idempotency key in the `receipts` table so that reruns skip the delivery.
    Statements use the database's SQL dialect; in `execute`, `{rows}` refers to the staging table. With custom
    statements or multiple updates, input files are processed one at a time.
    """

    table: DatabaseTable
    on_start: str | Script | None = None
    updates: Sequence[Assign | Accumulate] = ()
    execute: str | Script | None = None
    on_finish: str | Script | None = None
    receipts: str = "delivery_receipts"

    @property
    def one_file_at_a_time(self) -> bool:
        return bool(self.on_start or self.execute or self.on_finish or self.updates[1:])

    def receive(self, delivery: Delivery) -> None:
        spark = delivery.rows.sparkSession
        database = self.table.database
        idempotency_key = (
            int.from_bytes(
                hashlib.sha256(f"{delivery.label} {self}".encode()).digest()[:8]
            )
            >> 1
        )
        empty_receipts_df = spark.range(0).toDF("receipt")
        empty_receipts_df.write.jdbc(
            database.url, self.receipts, "ignore", dict(database.options)
        )
        if database.count(
            spark,
            self.receipts,
            f"{self.table.identifiers(empty_receipts_df)[0]} = {idempotency_key}",
        ):
            return
        with ExitStack() as exit_stack:
            stages = [
                self.on_start,
                *self._main_stage(delivery, exit_stack),
                self.on_finish,
            ]
            statements = [
                render_query(delivery.text(statement), delivery.env)
                for statement in stages
                if statement
            ]
            # SQL Server requires a semicolon after MERGE, while other databases reject it.
            terminator = ";" if database.url.startswith("jdbc:sqlserver:") else ""
            statements = [
                f"INSERT INTO {self.receipts} VALUES ({idempotency_key})",
                *statements,
            ]
            database.execute(
                spark, [statement + terminator for statement in statements]
            )

    def _main_stage(self, delivery: Delivery, exit_stack: ExitStack) -> list[str]:
        def create_staging_table(df: DataFrame) -> str:
            return exit_stack.enter_context(self.table.staged(df))

        if self.updates:
            net_changes = [
                (
                    update,
                    self.table.conformed(_compute_net_changes(update, delivery.rows)),
                )
                for update in self.updates
            ]
            return [
                self._merge(
                    update, create_staging_table(df), self.table.identifiers(df)
                )
                for update, df in net_changes
            ]
        if self.execute:
            return [
                delivery.text(self.execute).replace(
                    "{rows}", create_staging_table(delivery.rows_for(()))
                )
            ]
        df = self.table.conformed(
            delivery.rows_for(self.table.definition(delivery.rows.sparkSession).names)
        )
        return [self.table.insert_statement(df, create_staging_table(df))]

    def _merge(
        self, update: Assign | Accumulate, staging_table: str, columns: Sequence[str]
    ) -> str:
        key_cols = columns[: len(update.keys)]
        value_cols = columns[len(update.keys) :]
        set_template = (
            "{0} = s.{0}" if isinstance(update, Assign) else "{0} = t.{0} + s.{0}"
        )
        return f"""
            MERGE INTO {self.table.name} t USING {staging_table} s ON ({" AND ".join(map("t.{0} = s.{0}".format, key_cols))})
            WHEN MATCHED THEN UPDATE SET {", ".join(map(set_template.format, value_cols))}
        """


def _compute_net_changes(update: Assign | Accumulate, changes: DataFrame) -> DataFrame:
    """Reduce the changes to one net change per key, with the key columns followed by the value columns."""
    key_cols = [quoted(key) for key in update.keys]
    changes = changes.dropna(subset=key_cols)
    if isinstance(update, Assign):
        return get_latest_rows(changes, update.keys, update.order).select(
            *key_cols, *map(quoted, update.columns)
        )
    sums = [
        zeroifnull(F.sum(quoted(amount_col))).alias(name)
        for name, amount_col in update.amounts.items()
    ]
    return changes.groupBy(key_cols).agg(*sums)
