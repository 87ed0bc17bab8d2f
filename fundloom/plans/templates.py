"""Render and deliver messages using each application's stored template."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, when

from fundloom.functions import paths
from fundloom.functions.names import column
from fundloom.functions.text import (
    compile_template,
    decode_text,
    detect_encoding,
    render_template,
)
from fundloom.operators.groups import get_top_n_rows
from fundloom.operators.joins import join_null_safe
from fundloom.plans.run_log import FAILURE, PROCESSING, SUCCESS, RunLog
from fundloom.plans.targets import Delivery
from fundloom.session import materialize
from fundloom.sinks.tables import StoredTable


def get_latest_templates(files_df: DataFrame, root: str, field_count: int) -> DataFrame:
    """Return the latest file with non-null content under `<root>/<app>/template/` for each `app`.

    Ties are broken by ascending path. `template` is null if the file cannot be decoded or has a placeholder beyond
    `field_count`.
    """
    path = col("file_path")
    content = col("content")
    candidates_df = files_df.filter(
        path.startswith(f"{root}/") & path.contains("/template/") & content.isNotNull()
    )
    candidates_df = candidates_df.filter(
        paths.extract_subfolder(path) == "template"
    ).withColumn("app", paths.app_of(path))
    template = compile_template(
        decode_text(content, detect_encoding(content)), field_count
    )
    latest_df = get_top_n_rows(
        candidates_df, "place", ["app"], [desc("last_modified"), path], 1
    )
    return latest_df.select(
        "app", path.alias("template_path"), template.alias("template")
    )


@dataclass(frozen=True)
class StoredTemplateTarget:
    """Render each row's `fields` with the template of the application that owns the path in its `source` column.

    `listing` is the Parquet table of stored files and is reread on every delivery. Rendered rows are appended to
    `outbox` with their `template_path` and `message`. A source file without a usable template fails without affecting
    the others, and its rows are appended to `undelivered`. Status is recorded in `log` per source file.
    """

    outbox: StoredTable
    undelivered: StoredTable
    listing: str
    source: str
    fields: Sequence[str]
    log: RunLog
    job: str
    root: str = "exchange"

    def receive(self, delivery: Delivery) -> None:
        spark = delivery.rows.sparkSession
        df = delivery.rows_for(())
        source_path = column(self.source)
        templates_df = materialize(
            get_latest_templates(
                spark.read.parquet(self.listing), self.root, len(self.fields)
            )
        )
        files_df = (
            df.select(source_path.alias("file_path"))
            .distinct()
            .withColumn("app", paths.app_of(col("file_path")))
        )
        has_template = col("template").isNotNull()
        is_usable = col("usable")
        files_df = materialize(
            join_null_safe(
                files_df,
                templates_df.select("app", has_template.alias("usable")),
                ["app"],
                "left",
            )
        )
        rendered_df = join_null_safe(
            df.withColumn("app", paths.app_of(source_path)),
            templates_df,
            ["app"],
            "left",
        )
        rendered_df = rendered_df.withColumn(
            "message", render_template(col("template"), list(map(column, self.fields)))
        )
        with self.log.run(spark, self.job, "deliver", "file") as logged_run:
            self.log.record_files(logged_run, files_df, lit(PROCESSING), lit(None))
            for table, condition in (
                (self.undelivered, ~has_template),
                (self.outbox, has_template),
            ):
                table.append(
                    rendered_df.filter(condition).drop("app", "template"),
                    delivery.label,
                )
            status, log_message = (
                when(is_usable, SUCCESS).otherwise(text)
                for text in (FAILURE, "No usable template")
            )
            self.log.record_files(logged_run, files_df, status, log_message)
