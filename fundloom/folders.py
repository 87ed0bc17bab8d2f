"""DataFrame-based listing and moving of folder entries, run on the executors.

Executors access folders through Arrow, which supports local, mounted and HDFS paths. Other file systems, and moves
that must preserve the entry they replace, fall back to `storage`.
"""

from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from fundloom import storage

FILES_SCHEMA = "file_path string, last_modified timestamp_ntz"
_LISTING = pa.schema({"file_path": pa.string(), "last_modified": pa.timestamp("us")})


def list_entries(spark: SparkSession, folder: str) -> DataFrame:
    """List the non-hidden files and folders directly in `folder`, with UTC modification times to the millisecond."""
    uri = _arrow_uri(spark, folder)
    hidden_prefixes = storage.HIDDEN_PREFIXES
    if uri is None:
        entries = storage.entries(spark, folder)
        return spark.createDataFrame(
            pa.table([list(entries), list(entries.values())], _LISTING), FILES_SCHEMA
        )

    def list_folder(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        entries = fs.get_file_info(FileSelector(root, allow_not_found=True))
        mtimes = {entry.base_name: entry.mtime_ns // 10**6 * 1000 for entry in entries}
        names = [name for name in mtimes if not name.startswith(hidden_prefixes)]
        yield pa.record_batch([names, [mtimes[name] for name in names]], _LISTING)

    return spark.range(1, numPartitions=1).mapInArrow(list_folder, FILES_SCHEMA)


def move_entries(files: DataFrame, source: str, target: str) -> None:
    """Move each `file_path` from `source` to `target` with `storage.replace` semantics, skipping missing entries."""
    spark, pending = files.sparkSession, files.select("file_path")
    storage.make_dirs(spark, target)
    source_uri = _arrow_uri(spark, source)
    target_uri = _arrow_uri(spark, target)

    def move_non_conflicting(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (fs, source_dir), (_, target_dir) = FileSystem.from_uri(
            source_uri
        ), FileSystem.from_uri(target_uri)

        def exists(path: str) -> bool:
            return fs.get_file_info(path).type != FileType.NotFound

        for batch in batches:
            conflicts = []
            for name in batch["file_path"].to_pylist():
                if exists(f"{target_dir}/{name}"):
                    conflicts.append(name)
                    continue
                # Hadoop stores a local file's checksum in a .crc sidecar file, so move that too.
                for entry in (f".{name}.crc", name):
                    if exists(f"{source_dir}/{entry}"):
                        fs.move(f"{source_dir}/{entry}", f"{target_dir}/{entry}")
            yield pa.record_batch([conflicts], batch.schema)

    if source_uri and target_uri:
        pending = pending.mapInArrow(move_non_conflicting, pending.schema)
    storage.replace_all(
        spark,
        [(f"{source}/{name}", f"{target}/{name}") for (name,) in pending.collect()],
    )


def _arrow_uri(spark: SparkSession, path: str) -> str | None:
    file_system, hadoop_path = storage.resolve_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri().toASCIIString()
    try:
        return (
            uri
            if urlsplit(uri).scheme in ("file", "hdfs") and FileSystem.from_uri(uri)
            else None
        )
    except OSError:
        # Arrow could not load the native HDFS library.
        return None
