"""File listing, renaming and publishing utilities for any Hadoop file system.

This module only handles paths, scripts and marker files; data is always read and written by Spark. Outputs are never
overwritten: they are written to a hidden staging path and renamed into place, and any previous output is backed up.
"""

import itertools
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from datetime import datetime, timedelta

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

REPLACED_FOLDER = "_replaced"
REPLACED_STAMP = "%Y-%m-%d_%H-%M-%S"
HIDDEN_PREFIXES = ("_", ".")
CONCURRENT_MOVES = 16
MOVES_PER_THREAD = 64
PART_NAME = re.compile(r"/part-(\d+)(-[^/]*[-.]c)(\d+)(\.[^/]*)$")


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = _get_hadoop_path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def make_dirs(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of segments in the fully qualified `path`."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).depth()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under `path`."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def count_input_files(rows: DataFrame) -> int:
    """Count the input files of a DataFrame. Unlike `inputFiles`, this does not fetch every path from the JVM."""
    return len(rows._jdf.inputFiles())


def split(path: str) -> tuple[str, str]:
    """Split a path into its parent folder and base name. The path may be relative or end in a slash."""
    folder, name = posixpath.split(path.rstrip("/"))
    return folder or ".", name


def literal_path(path: str) -> str:
    """Escape the characters in `path` that Spark's readers would interpret as glob wildcards."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_status(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    """Return the Hadoop `FileStatus` of every path matching a glob pattern. Results stay in the JVM until accessed."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or []


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the non-hidden files and folders directly in `folder`.

    The listing is fetched from the JVM as a single string to avoid one Py4J call per entry.
    """
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    # The string has the form {<folder>/<name>,<folder>/<name>}, and names cannot contain a slash.
    child_names = f",{joined_paths[1:-1]}".split(
        f",{file_system.makeQualified(hadoop_path).toString()}/"
    )[1:]
    return sorted(name for name in child_names if not name.startswith(HIDDEN_PREFIXES))


def entries(spark: SparkSession, folder: str) -> dict[str, datetime]:
    """Map each non-hidden file and folder directly in `folder` to its UTC modification time, sorted by name."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return {}
    listing = sorted(
        (status.getPath().getName(), _get_modification_time(status))
        for status in file_system.listStatus(hadoop_path)
    )
    return {
        name: modified_at
        for name, modified_at in listing
        if not name.startswith(HIDDEN_PREFIXES)
    }


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a small text file."""
    with draft(spark, split(path)[0]) as staging_path:
        file_system, hadoop_path = resolve_path(spark, staging_path)
        with closing(file_system.create(hadoop_path, False)) as stream:
            stream.write(text.encode())
        move(spark, staging_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising `FileExistsError` if `target` already exists."""
    file_system, target_path = resolve_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(resolve_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def replace(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, backing up any existing target to `_replaced/` with its modification time."""
    file_system, target_path = resolve_path(spark, target)
    if file_system.exists(target_path):
        folder, name = split(target)
        stem, extension = posixpath.splitext(name)
        timestamp = _get_modification_time(
            file_system.getFileStatus(target_path)
        ).strftime(REPLACED_STAMP)
        suffixes = itertools.chain(
            [""], (f"_{number}" for number in itertools.count(2))
        )
        backup_paths = (
            f"{folder}/{REPLACED_FOLDER}/{stem}_{timestamp}{suffix}{extension}"
            for suffix in suffixes
        )
        move(
            spark,
            target,
            next(
                candidate for candidate in backup_paths if not exists(spark, candidate)
            ),
        )
    move(spark, source, target)


def replace_all(spark: SparkSession, moves: Sequence[tuple[str, str]]) -> None:
    """Apply `replace` to (source, target) pairs concurrently, skipping sources that no longer exist.

    All paths must be on the same file system, and the targets must be distinct.
    """
    if not moves:
        return
    (file_system, _), path_class = resolve_path(
        spark, moves[0][0]
    ), _get_hadoop_path_class(spark)
    for folder in {split(target)[0] for _, target in moves}:
        file_system.mkdirs(path_class(folder))

    def replace_one(pair: tuple[str, str]) -> None:
        src, dst = map(path_class, pair)
        if file_system.exists(src) and (
            file_system.exists(dst) or not file_system.rename(src, dst)
        ):
            replace(spark, *pair)

    with ThreadPoolExecutor(
        min(len(moves) // MOVES_PER_THREAD + 1, CONCURRENT_MOVES)
    ) as pool:
        list(pool.map(replace_one, moves))


def pad_part_numbers(spark: SparkSession, folder: str, levels: int = 0) -> None:
    """Zero-pad the names of newly written part files `levels` below `folder` so that they sort in numeric order.

    Spark pads the task number to five digits and the file counter to three, so `part-100000` would sort before
    `part-20000`. If any number exceeds its width, all are padded to ten digits.
    """
    part_prefix = f"{literal_path(folder)}{'/*' * levels}/part-"

    def pad_path(path: str) -> str:
        return PART_NAME.sub(
            lambda match: f"/part-{match[1]:0>10}{match[2]}{match[3]:0>10}{match[4]}",
            path,
        )

    if glob_status(spark, f"{part_prefix}{{{'[0-9]' * 6}*,*[-.]c{'[0-9]' * 4}.*}}"):
        paths = [
            status.getPath().toString()
            for status in glob_status(spark, f"{part_prefix}*")
        ]
        replace_all(
            spark, [(path, pad_path(path)) for path in paths if pad_path(path) != path]
        )


def change_extensions(spark: SparkSession, folder: str, extension: str) -> None:
    """Rename newly written part files in `folder` to use an extension that Spark's writers do not support."""
    paths = [f"{folder}/{name}" for name in names(spark, folder)]
    replace_all(
        spark, [(path, posixpath.splitext(path)[0] + extension) for path in paths]
    )


@contextmanager
def draft(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a unique staging path in `folder` that Spark's readers ignore, and delete anything left there on exit."""
    path = f"{folder}/_draft-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        file_system, hadoop_path = resolve_path(spark, path)
        file_system.delete(hadoop_path, True)


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Call `write` with a staging folder, then rename that folder to `path`, backing up any previous output."""
    with draft(spark, split(path)[0]) as staging_path:
        write(staging_path)
        replace(spark, staging_path, path)


def publish_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Like `publish`, but idempotent: do nothing if a previous attempt has already published `path`."""
    if exists(spark, path):
        return
    with draft(spark, split(path)[0]) as staging_path:
        write(staging_path)
        move(spark, staging_path, path)


def _get_hadoop_path_class(spark: SparkSession) -> JavaClass:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _get_modification_time(status: JavaObject) -> datetime:
    return datetime(1970, 1, 1) + timedelta(milliseconds=status.getModificationTime())
