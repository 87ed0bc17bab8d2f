"""Streaming file ingestion and routing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, when
from pyspark.sql.streaming import StreamingQuery

from fundloom.functions import paths
from fundloom.operators.columns import union_by_name
from fundloom.plans.exchange import Exchange
from fundloom.plans.inbox import FolderInbox
from fundloom.plans.job import Job
from fundloom.plans.load import resume_interrupted_batches, load_files, read_outcomes
from fundloom.plans.run_log import FAILURE
from fundloom.session import batched_file_listing
from fundloom.sources.listing import stream_files
from fundloom.sources.tables import SCHEMAS
from fundloom.streaming.batches import start_foreach_batch, with_trigger

ROUTE_COLUMNS = ["routable", "app", "job"]


def start_load(
    spark: SparkSession,
    job: Job,
    exchange: Exchange,
    env: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Run a job's load stage exactly once on each file that arrives in its application's input folder.

    The stream only discovers files, at most `max_files` per batch; the load stage reads those that belong to the job.
    Delivered files are archived and failed files stay in place. Zero-byte files are left for `run_load`.

    Spark's file source reports each path only once, so a rate source forces a batch on every trigger to pick up files
    resent under a previous name: any that was already delivered, or one that failed and has since been modified.
    """
    inbox = FolderInbox(exchange.input_folder(job.app))
    load_stage = job.load_stage()

    def load_batch(batch_df: DataFrame, _batch_label: str) -> None:
        run = job.start(batch_df.sparkSession, exchange, env, None, "file")
        resume_interrupted_batches(load_stage, run, inbox)
        outcomes_df = read_outcomes(run)
        # Treat all part files in a folder as a single input.
        names_df = batch_df.select(
            paths.path_segment(col("file_path"), 0).alias("file_path")
        )
        inputs_df = inbox.waiting(run).join(
            names_df.union(outcomes_df.select("file_path")), "file_path", "left_semi"
        )
        failed_df = outcomes_df.filter(col("status") == FAILURE)
        load_files(
            load_stage,
            run,
            inbox,
            inputs_df.join(failed_df, ["file_path", "last_modified"], "left_anti"),
        )

    heartbeat_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    stream_df = union_by_name(
        [stream_files(spark, inbox.folder, load_stage.max_files), heartbeat_df]
    )
    return start_foreach_batch(
        stream_df,
        f"{exchange.progress_folder(job.app, job.name)}/watch",
        load_batch,
        every=every,
    )


def watch_input(
    spark: SparkSession,
    job: Job,
    exchange: Exchange,
    env: str,
    *,
    every: str | None = None,
) -> None:
    """Run `start_load` and block until the query terminates."""
    with batched_file_listing(spark):
        start_load(spark, job, exchange, env, every=every).awaitTermination()


def start_routing(
    lines_df: DataFrame, output_path: str, *, every: str | None = None
) -> StreamingQuery:
    """Write a stream of lines, unchanged, to `routable=true/app=<app>/job=<job>` as their `file_path` says.

    Lines whose path names no application or no job go to `routable=false`. Spark's file sink commits each batch
    exactly once, and nothing is shuffled.
    """
    app = paths.app_of(col("file_path"))
    job = paths.job_of(col("file_path"))
    routable = coalesce((app != "") & (job != ""), lit(False))
    routed_df = lines_df.withColumns(
        {"routable": routable, "app": when(routable, app), "job": when(routable, job)}
    )
    writer = routed_df.writeStream.partitionBy(*ROUTE_COLUMNS).option(
        "checkpointLocation", f"{output_path}/_checkpoint"
    )
    return with_trigger(writer, every).start(output_path, "parquet")


def read_routed(spark: SparkSession, path: str) -> DataFrame:
    """Read the routed lines with their `app` and `job` partition columns, both null for unroutable lines."""
    return spark.read.schema(
        f"{SCHEMAS['feed_lines']}, routable boolean, app string, job string"
    ).parquet(path)


def compute_route_totals(routed_df: DataFrame) -> DataFrame:
    """Count the files, lines and characters per application and job."""
    per_file_df = routed_df.groupBy("app", "job", "file_path").agg(
        count("*").alias("line_count"), F.sum(length("line_text")).alias("characters")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("line_count", "characters")]
    return per_file_df.groupBy("app", "job").agg(count("*").alias("files"), *sum_exprs)
