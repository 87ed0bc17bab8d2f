"""Tests for sink output formats, and for write atomicity and idempotency."""

import os
import random
import uuid
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

from fundloom import storage
from fundloom.operators.groups import get_latest_rows
from fundloom.session import settings
from fundloom.sinks.dated import DatePartitionedOutput
from fundloom.sinks.delimited import Dialect, read_delimited, write_delimited
from fundloom.sinks.messages import render_html_tables, pack_envelopes
from fundloom.sinks.ordered import write_sorted
from fundloom.sinks.tables import (
    MergedTable,
    PartitionedTable,
    StoredTable,
    publish_table,
)
from fundloom.sinks.versioned import VersionedOutputs
from tests.support import (
    CLUSTER_LIKE_CONF,
    read_csv_records,
    create_df,
    read_part_files,
    collect_rows,
    collect_values,
)

PAIR_SCHEMA = "k string, n int"


def with_failing_column(df):
    return df.repartition(2).withColumn(
        "n", raise_error(lit("the source broke")).cast("int")
    )


def get_part_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


@pytest.mark.parametrize(
    "dialect", [Dialect(), Dialect("|", header=False, rows_per_file=50)]
)
def test_delimited_round_trip_preserves_arbitrary_text(spark, tmp_path, dialect):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices('a,|"\\ \r\n#\t\0é😀', k=rng.randint(1, 5)))
        for _ in range(1500)
    ]
    df = create_df(
        spark,
        "a string, b string, c string",
        zip(texts[::3], texts[1::3], texts[2::3], strict=True),
    )
    write_delimited(df, str(tmp_path / "out"), dialect)
    assert collect_rows(
        read_delimited(spark, str(tmp_path / "out"), df.schema, dialect)
    ) == collect_rows(df)


def test_delimited_round_trip_preserves_typed_values(spark, tmp_path):
    values = (
        datetime(2024, 3, 10, 2, 30, 0, 1),
        date(1500, 3, 1),
        Decimal("-9999999999999999.99"),
        1e-7,
    )
    df = create_df(
        spark,
        "t timestamp_ntz, d date, m decimal(18,2), x double",
        [values, [None] * 4],
    )
    write_delimited(df, str(tmp_path / "out"))
    assert collect_rows(
        read_delimited(spark, str(tmp_path / "out"), df.schema)
    ) == collect_rows(df)


def test_fields_are_quoted_only_when_required(spark, tmp_path):
    df = create_df(
        spark, "a string, b string", [("#1", " x\\ "), ("", None), ('q"', "a;b,c")]
    ).coalesce(1)
    write_delimited(
        df, str(tmp_path / "out"), Dialect(";", header=["A", "B"], rows_per_file=2)
    )
    assert read_part_files(tmp_path / "out") == [
        "A;B\n#1; x\\ \n;\n",
        'A;B\n"q""";"a;b,c"\n',
    ]
    with pytest.raises(ValueError, match="1 names"):
        write_delimited(df, str(tmp_path / "other"), Dialect(header=["A"]))


def test_single_column_null_row_is_preserved(spark, tmp_path):
    df = create_df(spark, "n int", [(1,), (None,)])
    write_delimited(df.coalesce(1), str(tmp_path / "out"))
    assert read_part_files(tmp_path / "out") == ['n\n1\n""\n']
    assert collect_rows(read_delimited(spark, str(tmp_path / "out"), df.schema)) == [
        (None,),
        (1,),
    ]


def test_sorted_writes_preserve_order_across_part_files(spark, tmp_path):
    df = spark.range(300).selectExpr(
        "string(id % 2) AS k", "(id * 7) % 300 AS n", "'x' AS filler"
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        write_delimited(
            df,
            str(tmp_path / "out"),
            Dialect(rows_per_file=20),
            order=["n"],
            folder_by=["k"],
        )
        write_sorted(df, str(tmp_path / "sorted"), ["n"])
    assert [int(n) for n, _ in read_csv_records(tmp_path / "out/k=1")] == list(
        range(1, 300, 2)
    )
    parts = sorted((tmp_path / "sorted").glob("part-*"))
    assert len(parts) > 1
    assert [n for part in parts for n in pq.read_table(part)["n"].to_pylist()] == list(
        range(300)
    )


def test_failed_write_keeps_previous_output_and_cleans_up(spark, tmp_path):
    df = create_df(spark, PAIR_SCHEMA, [("a", 1)])
    publish_table(df, str(tmp_path / "out"))
    with pytest.raises(Exception, match="the source broke"):
        publish_table(with_failing_column(df), str(tmp_path / "out"))
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    assert collect_rows(spark.read.parquet(str(tmp_path / "out"))) == [("a", 1)]


def test_replaced_outputs_with_equal_mtimes_get_distinct_backups(spark, tmp_path):
    for text in ("first", "second", "third"):
        storage.publish(
            spark,
            str(tmp_path / "out.csv"),
            lambda staging_path, text=text: Path(staging_path).write_text(text),
        )
        os.utime(tmp_path / "out.csv", (86_400, 86_400))
    backups = {
        path.name: path.read_text() for path in (tmp_path / "_replaced").iterdir()
    }
    assert backups == {
        "out_1970-01-02_00-00-00.csv": "first",
        "out_1970-01-02_00-00-00_2.csv": "second",
    }
    assert (tmp_path / "out.csv").read_text() == "third"


def test_stored_table_commits_are_idempotent_per_label_and_versioned(spark, tmp_path):
    table = StoredTable(str(tmp_path / "table"), PAIR_SCHEMA)
    assert table.read(spark).isEmpty()
    for _ in range(2):
        table.append(create_df(spark, PAIR_SCHEMA, [("a", 1)]), "first")
        table.append(create_df(spark, "n int", [(2,)]), "second")
        table.replace(table.read(spark).withColumn("n", col("n") * 10), "third")
    with pytest.raises(Exception, match="the source broke"):
        table.replace(with_failing_column(table.read(spark)), "fourth")
    assert collect_rows(table.read(spark)) == [(None, 20), ("a", 10)]
    assert collect_rows(table.read(spark, version=2)) == [(None, 2), ("a", 1)]
    with pytest.raises(ValueError, match="label"):
        table.append(table.read(spark), "../elsewhere")


def test_merged_table_compacts_only_when_batches_are_large_relative_to_base(
    spark, tmp_path
):
    def count_live_commits_after_upserts(name, initial_row_count):
        initial_df = spark.range(initial_row_count).selectExpr(
            "IF(id = 0, 'a', md5(string(id))) AS k", "0 AS n"
        )
        stored_table = StoredTable.starting_with(str(tmp_path / name), initial_df)
        table = MergedTable(
            stored_table, lambda df: get_latest_rows(df, ["k"], ["n"]), check_every=2
        )
        for number in (2, 1, 1):
            table.upsert(
                create_df(spark, PAIR_SCHEMA, [("a", number)]), f"batch-{number}"
            )
        assert collect_rows(table.read(spark).filter("k = 'a'")) == [("a", 2)]
        return len(stored_table.live_commits(spark))

    assert count_live_commits_after_upserts("small", 1) == 1
    assert count_live_commits_after_upserts("large", 5000) == 3


def test_replace_partitions_leaves_other_partitions_unchanged(spark, tmp_path):
    table = PartitionedTable(str(tmp_path / "table"), PAIR_SCHEMA, "k")
    table.replace_partitions(
        create_df(spark, PAIR_SCHEMA, [("a/b", 1), ("007", 2), ("gone", 3), (None, 4)]),
        "first",
    )
    mtimes_before = get_part_file_mtimes(table.path)
    table.replace_partitions(
        create_df(spark, PAIR_SCHEMA, [("a/b", 5)]),
        "second",
        also=create_df(spark, PAIR_SCHEMA, [("gone", 0)]),
    )
    assert collect_rows(table.read(spark)) == [(None, 4), ("007", 2), ("a/b", 5)]
    assert mtimes_before.items() <= get_part_file_mtimes(table.path).items()
    assert len(get_part_file_mtimes(table.path)) == len(mtimes_before) + 2


def test_rerun_overwrites_only_its_date_partition_even_when_empty(spark, tmp_path):
    df = create_df(
        spark, "day date, n int", [(date(2024, 2, 28), 1), (date(2024, 2, 29), 2)]
    )
    dev_output, prod_output = (
        DatePartitionedOutput(str(tmp_path), env, "yyyy-MM-dd", offset_days=1)
        for env in ("dev", "prod")
    )
    dev_output.backfill(df, col("day"))
    prod_output.write(df, date(2024, 2, 28))
    mtimes_before = get_part_file_mtimes(tmp_path / "env=dev/date_stamp=2024-03-01")
    dev_output.write(df.filter("false"), date(2024, 2, 28))
    assert collect_rows(
        dev_output.read(spark, df.schema), "env", "date_stamp", "n"
    ) == [("dev", "2024-03-01", 2)]
    assert (
        get_part_file_mtimes(tmp_path / "env=dev/date_stamp=2024-03-01")
        == mtimes_before
    )
    assert collect_values(prod_output.read(spark, df.schema), "n") == [1, 2]


def test_every_delivery_is_retained_as_a_readable_version(spark, tmp_path):
    store = VersionedOutputs(str(tmp_path / "store"), "n int")

    def deliver(*sources):
        deliveries = [(source[0], source, datetime(2024, 1, 1)) for source in sources]
        df = create_df(
            spark, "source string, n int", [("a1", 1), ("a2", 2), ("a2", 2), ("b1", 3)]
        )
        store.deliver(
            create_df(
                spark,
                "output string, source string, last_modified timestamp_ntz",
                deliveries,
            ),
            df,
        )

    deliver("a1", "a2", "b1")
    assert collect_values(store.read(spark), "n") == [2, 2, 3]
    deliver("a2", "b2")
    assert collect_rows(store.versions(spark), "source", "version", "is_current") == [
        ("a1", 1, False),
        ("a2", 2, True),
        ("b1", 1, False),
        ("b2", 2, True),
    ]
    assert collect_values(store.read(spark), "n") == [2, 2]
    assert collect_values(store.read(spark, "source = 'a1'"), "n") == [1]


def test_envelopes_preserve_message_order(spark):
    df = create_df(spark, PAIR_SCHEMA, [("c", 2), ("a", 0), (None, 1)])
    assert collect_rows(
        pack_envelopes(df, "<m>\n${0}</m>", ["k"], [], "n", 2, 'a"b')
    ) == [
        (
            0,
            2,
            '<envelope ack="info" transaction="a&quot;b" ><m>a</m><m></m></envelope>',
        ),
        (1, 1, '<envelope ack="info" transaction="a&quot;b" ><m>c</m></envelope>'),
    ]


def test_long_html_reports_are_paginated(spark):
    df = create_df(spark, PAIR_SCHEMA, [("job", 30), ("job", 10), ("job", 20)])
    assert collect_rows(
        render_html_tables(df, "<tr>${n}</tr>", ["k"], ["n"], rows_per_page=2)
    ) == [
        ("job", 0, 2, "<table><tr>10</tr><tr>20</tr></table>"),
        ("job", 1, 1, "<table><tr>30</tr></table>"),
    ]
