"""Spark session setup and shared storage for intermediate data."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fundloom import storage

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load generates more classes than the default cache size of 100, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # AQE regenerates the full plan description after every stage, and the default explain mode is slow to render.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

NO_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
TRUE_SIZE = {"compression": "none", "parquet.enable.dictionary": "false"}
# Join keys up to this size are worth broadcasting to avoid shuffling entire documents.
KEY_BROADCAST_BYTES = 32 << 20
CONCURRENT_JOBS = 4

Item = TypeVar("Item")
Result = TypeVar("Result")

_SCOPE: ContextVar[str | None] = ContextVar("intermediate_scope", default=None)


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings. If `master` is omitted, `spark-submit` supplies it."""
    builder = SparkSession.builder.appName("fundloom").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fundloom-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, *, bulk: bool = False) -> DataFrame:
    """Write `rows` to Parquet in the shared directory and read them back, so they are computed only once.

    This truncates the lineage, and the data survives executor loss. It is deleted when the enclosing
    `intermediate_scope` exits or, outside a scope, when the application ends.

    A join broadcasts the table if its files are below the broadcast threshold, and shuffles it otherwise. Keys can
    compress 100x, so data is stored uncompressed to keep that size estimate accurate. Pass `bulk` to compress data
    that is never the small side of a join.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(
        _store(rows, {} if bulk else TRUE_SIZE)
    )


def materialize_keys(keys: DataFrame) -> DataFrame:
    """Materialize the narrow side of a join whose other side has rows that are hundreds of times wider.

    Adds a broadcast hint if the uncompressed size is at most `KEY_BROADCAST_BYTES`. Above that size, or if broadcast
    joins are disabled in the session, the join shuffles both sides.
    """
    spark = keys.sparkSession
    path = _store(keys, TRUE_SIZE)
    keys_df = spark.read.schema(keys.schema).parquet(path)
    broadcast_enabled = not spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        keys_df.hint("broadcast")
        if broadcast_enabled and storage.size(spark, path) <= KEY_BROADCAST_BYTES
        else keys_df
    )


def _store(rows: DataFrame, options: Mapping[str, str]) -> str:
    spark, scope_dir = rows.sparkSession, _SCOPE.get()
    path = (
        f"{scope_dir}/{uuid.uuid4().hex}"
        if scope_dir
        else new_scratch_path(spark, "intermediate")
    )
    rows.write.options(**options, **NO_MARKER).parquet(path)
    if not scope_dir:
        fs, hadoop_path = storage.resolve_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def intermediate_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context on exit, so streaming batches do not fill the shared directory."""
    scope_dir = new_scratch_path(spark, "intermediate")
    token = _SCOPE.set(scope_dir)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        fs, hadoop_path = storage.resolve_path(spark, scope_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.set(key, value)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys, keeping the last value. They are valid JSON, but Spark rejects them by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def batched_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core when reading many paths. By default Spark starts one task per path."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def run_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark `work` for each item in a thread pool, so small stages do not leave executors idle.

    Results are returned in input order. An exception is raised only after all items have finished.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(work), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
