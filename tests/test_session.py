"""Tests for the shared directory, concurrent execution and file operations."""

import threading
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from fundloom import folders, storage
from fundloom.session import (
    intermediate_scope,
    materialize,
    get_shared_dir,
    run_concurrently,
)
from tests.support import create_df, list_visible_names, write_file


def test_intermediate_tables_are_written_to_shared_dir(spark):
    [file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert Path(get_shared_dir(spark)).name in Path(file).parts


@pytest.mark.parametrize(("keys", "broadcast"), [(100, True), (100_000, False)])
def test_broadcast_decision_uses_uncompressed_size(spark, capsys, keys, broadcast):
    keys_df = materialize(
        spark.range(keys, numPartitions=1).selectExpr(
            "repeat('a', 200) || id % 10 AS key"
        )
    )
    spark.range(10**12).selectExpr("string(id) AS key").join(
        keys_df, "key", "left_semi"
    ).explain()
    assert ("Broadcast" in capsys.readouterr().out) == broadcast


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/w/"}
            )
        )
        == "hdfs:/w"
    )
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_calls_inherit_intermediate_scope(spark):
    all_started = threading.Barrier(3, timeout=60)

    def materialize_range(size):
        all_started.wait()
        return materialize(spark.range(size, numPartitions=1))

    with intermediate_scope(spark):
        materialized_dfs = run_concurrently(spark, materialize_range, [3, 1, 2])
        assert [df.count() for df in materialized_dfs] == [3, 1, 2]
        files = [
            Path(urlparse(file).path)
            for df in materialized_dfs
            for file in df.inputFiles()
        ]
        assert [file.exists() for file in files] == [True] * 3
    assert not any(file.exists() for file in files)


def test_failure_does_not_cancel_other_concurrent_calls(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda number: results.append(10 // number), range(10))
    assert len(results) == 9


def test_move_entries_backs_up_replaced_files_and_is_idempotent(spark, tmp_path):
    for name in ("in/resent.csv", "in/parts.csv/part-0", "in/other.csv"):
        write_file(tmp_path, name, "new")
    write_file(tmp_path, "out/resent.csv", "old")
    files_df = create_df(spark, "file_path string", [("resent.csv",), ("parts.csv",)])
    for _ in range(2):
        folders.move_entries(files_df, str(tmp_path / "in"), str(tmp_path / "out"))
    assert (
        list_visible_names(tmp_path / "in"),
        list_visible_names(tmp_path / "out"),
    ) == (["other.csv"], ["parts.csv", "resent.csv"])
    assert (tmp_path / "out/resent.csv").read_text() == "new\n"
    assert [
        backup.read_text() for backup in (tmp_path / "out/_replaced").iterdir()
    ] == ["old\n"]


def test_output_path_may_be_relative_or_have_trailing_slash(spark, tmp_path):
    assert storage.split("report.csv") == (".", "report.csv")
    for text in ("old", "new"):
        storage.publish(
            spark,
            f"{tmp_path}/out/",
            lambda staging_path, name=text: write_file(staging_path, name),
        )
    assert (
        list_visible_names(tmp_path / "out"),
        len(list(tmp_path.glob("_replaced/out_*/old"))),
    ) == (["new"], 1)


def test_driver_fallback_matches_distributed_listing_and_moves_entries(
    spark, tmp_path, monkeypatch
):
    for name in ("empty.csv", "a ü%41.csv/part-0", "_hidden", ".hidden"):
        write_file(tmp_path / "in ü", name)
    distributed_entries = sorted(
        folders.list_entries(spark, f"{tmp_path}/in ü").collect()
    )
    monkeypatch.setattr(folders, "_arrow_uri", lambda *_: None)
    listing_df = folders.list_entries(spark, f"{tmp_path}/in ü")
    assert sorted(listing_df.collect()) == distributed_entries
    folders.move_entries(listing_df, f"{tmp_path}/in ü", f"{tmp_path}/out")
    assert list_visible_names(tmp_path / "out") == ["a ü%41.csv", "empty.csv"]


@pytest.mark.parametrize(
    "numbers", [[(20_000, 0), (99_999, 0), (100_000, 0)], [(7, 200), (7, 1000), (8, 0)]]
)
def test_padded_part_file_names_sort_in_numeric_order(spark, tmp_path, numbers):
    for index, (task_id, file_number) in enumerate(numbers):
        write_file(
            tmp_path / "key=1",
            f"part-{task_id:05d}-0a-c123-9f.c{file_number:03d}.csv",
            str(index),
        )
    storage.pad_part_numbers(spark, str(tmp_path), levels=1)
    assert [part.read_text() for part in sorted(tmp_path.glob("*/part-*"))] == [
        "0\n",
        "1\n",
        "2\n",
    ]


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_listing_handles_special_characters_in_names(spark, tmp_path, scheme):
    for name in ("a,b}", "{ü %41", "_hidden"):
        write_file(tmp_path / "x, y", name)
    assert storage.names(spark, f"{scheme}{tmp_path}/x, y/") == ["a,b}", "{ü %41"]
    assert storage.names(spark, f"{scheme}{tmp_path}/absent") == []
