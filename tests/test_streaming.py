"""Tests for streaming restarts, late-arriving data and micro-batch replay."""

import json
import os
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fundloom.operators.validation import Rule
from fundloom.plans.job import Job, run_load
from fundloom.plans.load import Load
from fundloom.plans.targets import TableTarget
from fundloom.sinks.tables import MergedTable, StoredTable
from fundloom.sources.delimited import Field, Layout
from fundloom.sources.tables import SCHEMAS, read_table, stream_table, table_path
from fundloom.streaming import files, queries, sql, tables
from tests.support import (
    FailOnceTarget,
    assert_matches_sql,
    create_df,
    list_visible_names,
    collect_rows,
    collect_values,
    write_file,
)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a helper that streams batches into a table, failing after each upsert so that a restart replays the batch."""
    original_upsert = MergedTable.upsert

    def upsert_then_fail(self, changes, label):
        original_upsert(self, changes, label)
        raise ConnectionError("stopped before the batch was acknowledged")

    def stream_batches(table_cls, source, *batches):
        table = table_cls(str(tmp_path / "table"))
        input_path = str(tmp_path / "arrivals")
        for batch in batches:
            create_df(spark, source, batch).write.mode("append").parquet(input_path)
            stream_df = spark.readStream.schema(SCHEMAS[source]).parquet(input_path)
            with monkeypatch.context() as patched:
                patched.setattr(MergedTable, "upsert", upsert_then_fail)
                with pytest.raises(StreamingQueryException, match="acknowledged"):
                    table.start(stream_df).awaitTermination()
            table.start(stream_df).awaitTermination()
        return table

    return stream_batches


@pytest.mark.parametrize(
    ("report", "source", "is_early"),
    [
        (
            queries.stream_route_by_file,
            "feed_lines",
            "xxhash64(file_path, line_no) < 0",
        ),
        (queries.stream_running_pnl, "feed_lines", "line_no < 100"),
        (queries.stream_ledger_upsert, "fund_transactions", "xxhash64(id) < 0"),
        (queries.stream_order_upsert, "api_responses", "xxhash64(response_id) < 0"),
        (queries.stream_snapshot_value, "positions", "xxhash64(iv_id, loaded_at) < 0"),
        (queries.stream_run_failures, "run_log", "xxhash64(run_id) < 0"),
    ],
)
def test_restart_processes_remaining_rows(
    spark, books, tmp_path, report, source, is_early
):
    for batch_filter in (is_early, f"NOT ({is_early})"):
        read_table(spark, books, source).filter(batch_filter).write.mode(
            "append"
        ).parquet(table_path(str(tmp_path), source))
        result_df = report(spark, str(tmp_path), output=str(tmp_path / "output"))
    assert_matches_sql(result_df, books, getattr(sql, report.__name__.upper()))


def test_backlog_is_processed_in_multiple_micro_batches(spark, awkward_books, tmp_path):
    input_path = table_path(str(tmp_path), "positions")
    read_table(spark, awkward_books, "positions").write.partitionBy(
        "position_date"
    ).parquet(input_path)
    totals = tables.SnapshotTotals(str(tmp_path / "totals"))
    totals.start(
        stream_table(spark, str(tmp_path), "positions", batch_bytes=1)
    ).awaitTermination()
    assert (
        len(list_visible_names(totals.path)) == len(list_visible_names(input_path)) == 4
    )
    assert_matches_sql(totals.read(spark), awkward_books, sql.STREAM_SNAPSHOT_VALUE)


def test_late_version_does_not_overwrite_newer_version(spark, feed):
    def make_version(applied_transaction_id, version_id, status):
        return {
            "applied_transaction_id": applied_transaction_id,
            "id": version_id,
            "tst_code": status,
        }

    first_batch = [make_version(1, 5, None), make_version(None, 2, "OK")]
    second_batch = [make_version(1, 3, "OK"), make_version(None, 4, "VOID")]
    ledger_df = feed(
        tables.CurrentLedger, "fund_transactions", first_batch, second_batch
    ).read(spark)
    current_rows = collect_rows(
        ledger_df, "applied_transaction_id", "id", "tst_code", "versions"
    )
    assert current_rows == [(None, 4, "VOID", 2), (1, 5, None, 2)]


def test_order_upsert_keeps_latest_received_record(spark, feed):
    def make_response(response_id, day, *records):
        return response_id, datetime(2024, 1, day), json.dumps({"data": records})

    first_batch = [
        make_response(
            1,
            9,
            {"orderId": "A", "state": "NEW", "quantity": 5},
            {"orderId": "A", "state": "FILLED"},
            {},
        )
    ]
    second_batch = [
        make_response(2, 1, {"orderId": "A", "state": "OLD"}, {"orderId": "B"}),
        (3, datetime(2024, 1, 1), "{"),
    ]
    orders = feed(tables.CurrentOrders, "api_responses", first_batch, second_batch)
    assert collect_rows(orders.read(spark), "order_id", "state", "quantity") == [
        ("A", "FILLED", None),
        ("B", None, None),
    ]
    assert collect_values(orders.quarantine.read(spark), "response_id") == [3]


def test_running_pnl_max_and_min_are_tracked_across_batches(spark, feed):
    lines = [
        ("a_trades_1", *line)
        for line in enumerate(["qty price ", "10 5 ", "0 7 ", "2 5 ", "-20 4 ", "1 1 "])
    ]
    totals_df = feed(tables.TradeTotals, "feed_lines", lines[:3], lines[3:]).read(spark)
    assert collect_rows(totals_df) == [
        ("a_trades_1", 4, 5, Decimal(-19), Decimal(60), Decimal(-20))
    ]


def test_late_rows_are_included_in_snapshot_totals(spark, feed):
    def make_lot(month, value):
        key = {"total_fund_code": "F", "position_date": date(2024, 1, 1)}
        return key | {"bid_market_value": value, "loaded_at": datetime(2024, month, 1)}

    totals = feed(
        tables.SnapshotTotals,
        "positions",
        [make_lot(6, Decimal(5))],
        [make_lot(1, Decimal(7)), make_lot(1, None)],
    )
    assert collect_rows(totals.read(spark)) == [
        ("F", date(2024, 1, 1), None, None, 3, 1, Decimal(12), datetime(2024, 6, 1))
    ]


def test_failed_jobs_are_deduplicated_per_hour(spark, feed):
    def make_run(job, status, hour, minute):
        return 0, job, "load", "file", status, None, datetime(2024, 1, 1, hour, minute)

    first_batch = [make_run("a", "FAILURE", 1, 0), make_run("a", "SUCCESS", 23, 0)]
    second_batch = [
        make_run("a", "FAILURE", 1, 59),
        make_run("b", "FAILURE", 1, 30),
        make_run("c", "PROCESSING", 1, 30),
    ]
    assert collect_rows(
        feed(tables.HourlyRuns, "run_log", first_batch, second_batch).read(spark)
    ) == [
        ("load", datetime(2024, 1, 1, 1), 4, 3, 1, 2),
        ("load", datetime(2024, 1, 1, 23), 1, 0, 0, 0),
    ]


def test_lines_are_routed_once_and_unroutable_lines_are_partitioned_separately(
    spark, tmp_path
):
    routed_path = tmp_path / "routed"
    input_path = str(tmp_path / "arrivals")
    for batch in (
        [("x/007/input/fx_1.csv", 0, "")],
        [("x/007/input/fx_2.csv", 0, "é😀"), ("x/a/readme", 0, "?")],
        [],
    ):
        create_df(spark, "feed_lines", batch).write.mode("append").parquet(input_path)
        stream_df = spark.readStream.schema(SCHEMAS["feed_lines"]).parquet(input_path)
        files.start_routing(stream_df, str(routed_path)).awaitTermination()
    totals_df = files.compute_route_totals(files.read_routed(spark, str(routed_path)))
    assert collect_rows(totals_df) == [(None, None, 1, 1, 1), ("007", "fx", 2, 2, 2)]
    assert list_visible_names(routed_path) == ["routable=false", "routable=true"]
    assert list_visible_names(routed_path / "routable=true/app=007") == ["job=fx"]


def test_incoming_files_are_loaded_exactly_once(spark, exchange, tmp_path):
    inbox = Path(exchange.input_folder("app"))
    table = StoredTable(str(tmp_path / "table"), "original_index int, n int")
    load = Load(
        [TableTarget(table), FailOnceTarget()],
        Layout([Field("n", "integer")]),
        rules=[Rule("unique", ["n"])],
    )
    job = Job("app", "job", load=load)
    write_file(inbox, "job_1.csv", "n", "1", "1", "2")
    write_file(inbox, "job_bad.csv", "n", "3", "three")
    with pytest.raises(StreamingQueryException, match="target is down"):
        files.start_load(spark, job, exchange, "dev").awaitTermination()
    assert list_visible_names(inbox) == ["job_1.csv", "job_bad.csv"]

    write_file(inbox, "job_late.csv", "n", "1")
    os.utime(inbox / "job_late.csv", (1000, 1000))
    files.start_load(spark, job, exchange, "dev").awaitTermination()
    write_file(inbox, "other_1.csv", "n", "9")
    files.start_load(spark, job, exchange, "dev").awaitTermination()
    assert collect_rows(table.read(spark)) == [(0, 1), (0, 1), (2, 2)]
    assert list_visible_names(inbox) == ["job_bad.csv", "other_1.csv"]

    write_file(inbox, "job_bad.csv", "n", "3")
    run_load(spark, job, exchange, "dev")
    assert collect_values(table.read(spark), "n") == [1, 1, 2, 3]


def test_stream_reads_only_matching_files_and_preserves_order(
    spark, exchange, tmp_path
):
    inbox = Path(exchange.input_folder("app"))
    table = StoredTable(str(tmp_path / "table"), "k string")
    write_file(inbox, "job_2.csv", "k", "older")
    os.utime(inbox / "job_2.csv", (1000, 1000))
    for part in "ab":
        write_file(inbox, f"job_1 ü%41.csv/part-{part}", "k", part)
    # Synthetic test file, deliberately not valid gzip.
    write_file(inbox, "other_1.gz", "not compressed at all")
    files.watch_input(
        spark,
        Job("app", "job", load=Load([TableTarget(table, truncate=True)])),
        exchange,
        "dev",
    )
    assert (collect_values(table.read(spark), "k"), list_visible_names(inbox)) == (
        ["a", "b"],
        ["other_1.gz"],
    )


def test_stream_recovers_after_corrupt_file_is_removed(spark, exchange, tmp_path):
    inbox = Path(exchange.input_folder("app"))
    table = StoredTable(str(tmp_path / "table"), "k string")
    job = Job("app", "job", load=Load([TableTarget(table)]))
    write_file(inbox, "job_1.csv", "k", "a")
    # Synthetic test file, deliberately not valid gzip.
    write_file(inbox, "job_2.gz", "not compressed at all")
    with pytest.raises(StreamingQueryException, match="FAILED_READ_FILE"):
        files.watch_input(spark, job, exchange, "dev")
    (inbox / "job_2.gz").unlink()
    files.watch_input(spark, job, exchange, "dev")
    assert (collect_values(table.read(spark), "k"), list_visible_names(inbox)) == (
        ["a"],
        [],
    )


def test_resent_file_is_reloaded_and_failed_file_is_retried_only_when_modified(
    spark, exchange, tmp_path
):
    inbox = Path(exchange.input_folder("app"))
    table = StoredTable(str(tmp_path / "table"), "n int")
    job = Job(
        "app",
        "job",
        load=Load([TableTarget(table)], Layout([Field("n", "integer")]), max_files=1),
    )
    for batch in (
        {"job_daily.csv": "1", "job_bad.csv": "two"},
        {"job_daily.csv": "3"},
        {"job_bad.csv": "2"},
    ):
        for name, value in batch.items():
            write_file(inbox, name, "n", value)
        files.watch_input(spark, job, exchange, "dev")
    assert (collect_values(table.read(spark), "n"), list_visible_names(inbox)) == (
        [1, 2, 3],
        [],
    )
    assert (
        exchange.run_log.events(spark).filter("return_status = 'FAILURE'").count() == 1
    )


def test_trade_totals_handle_out_of_order_lines(spark, feed):
    lines = [
        ("a_trades_1", *line)
        for line in enumerate(["qty price ", "10 5 ", "", "2 5 ", "-20 4 ", "1 1 "])
    ]
    totals_df = feed(
        tables.TradeTotals, "feed_lines", lines[1::3], lines[0::3] + lines[2::3]
    ).read(spark)
    assert collect_rows(totals_df) == [
        ("a_trades_1", 4, 5, Decimal(-19), Decimal(60), Decimal(-20))
    ]


@pytest.mark.parametrize(
    "report", [queries.stream_snapshot_value, queries.stream_run_failures]
)
def test_aggregations_do_not_use_state_store(spark, awkward_books, tmp_path, report):
    report(spark, awkward_books, output=str(tmp_path))
    assert "state" not in list_visible_names(tmp_path / "_checkpoint")
