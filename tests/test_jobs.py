"""End-to-end tests for extract and load jobs, including failures and restarts."""

import os
import shutil
import uuid
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from fundloom import storage
from fundloom.feeds import jobs, queries, sql
from fundloom.feeds.trades import match_trades_fifo, write_running_pnl
from fundloom.operators.columns import Constant
from fundloom.operators.validation import DUPLICATE_VALUE, NULL_VALUE, Rule, Severity
from fundloom.plans import targets
from fundloom.plans.exchange import Exchange
from fundloom.plans.extract import Extract, Join, Query, Rename, Select
from fundloom.plans.inbox import FolderInbox, TableInbox
from fundloom.plans.job import Job, load_arrivals, run_extract, run_job, run_load
from fundloom.plans.load import UNREADABLE_RECORD, Load
from fundloom.plans.scripts import Script
from fundloom.plans.sources import (
    FileSource,
    ParquetSource,
    QuerySource,
    ResponseSource,
)
from fundloom.plans.targets import Delivery, FileTarget, StagedTarget, TableTarget
from fundloom.sinks.delimited import Dialect
from fundloom.sinks.tables import PartitionedTable, StoredTable
from fundloom.sources.delimited import Field, Layout
from fundloom.sources.tables import read_table, table_path
from tests.support import (
    FailOnceTarget,
    assert_matches_sql,
    read_csv_records,
    create_df,
    list_visible_names,
    read_part_files,
    collect_rows,
    collect_values,
    write_file,
)

PAIR_SCHEMA = "k string, n int"
PAIR_LAYOUT = Layout([Field("k"), Field("n", "integer")])
RUN_TIME = datetime(2024, 7, 1, 6, 30, 0, 5)
STAGED_NAME = "job_2024-07-01-06-30-00-000005.csv"
SOURCE = QuerySource(
    "SELECT * FROM VALUES ('{ENV}', 1), ('[ENV],\\n\"', 2), (NULL, 3) AS pairs(k, n)"
)


@pytest.fixture
def table(tmp_path):
    return StoredTable(str(tmp_path / "table"), PAIR_SCHEMA)


@pytest.fixture
def inbox(exchange):
    return Path(exchange.input_folder("app"))


def make_load_job(*destinations, **options):
    return Job("app", "job", load=Load(destinations, PAIR_LAYOUT, **options))


def test_extract_is_staged_with_utc_timestamp_and_logged(spark, exchange, inbox):
    extract = Extract(
        {"pairs": SOURCE},
        [Select("pairs", {"n": "number", "k": "key"})],
        [Constant(1, "c", "x")],
    )
    local_time = RUN_TIME.replace(tzinfo=UTC).astimezone(timezone(timedelta(hours=9)))
    staged_path = run_extract(
        spark, Job("app", "job", extract), exchange, "test", local_time, trigger="queue"
    )
    assert staged_path == str(inbox / STAGED_NAME)
    assert sorted(read_csv_records(staged_path)) == [
        ["1", "x", "test"],
        ["2", "x", 'test,\n"'],
        ["3", "x", ""],
    ]
    assert all(
        part.startswith("number,c,key\n") for part in read_part_files(staged_path)
    )
    events = collect_rows(
        exchange.run_log.events(spark),
        "update_timestamp",
        "logger",
        "trigger_type",
        "return_status",
    )
    assert [event[1:] for event in events] == [
        ("extract", "queue", "PROCESSING"),
        ("extract", "queue", "SUCCESS"),
    ]


@pytest.mark.parametrize(
    ("step", "message"),
    [
        (Rename("pairs", ["only"]), "1 names"),
        (Query("bad", "SELECT n div (n - 3) AS n FROM pairs"), "DIVIDE_BY_ZERO"),
    ],
)
def test_failed_extract_stages_nothing_and_logs_error(
    spark, exchange, inbox, step, message
):
    with pytest.raises(Exception, match=message):
        run_extract(
            spark,
            Job("app", "job", Extract({"pairs": SOURCE}, [step])),
            exchange,
            "dev",
        )
    [(status, logged_message)] = collect_rows(
        exchange.run_log.runs(spark), "return_status", "return_message"
    )
    assert status == "FAILURE"
    assert message in logged_message
    assert list_visible_names(inbox) == []


def test_join_selects_columns_by_dataset_and_drops_all_null_rows(spark):
    datasets = {
        "a": create_df(spark, "id int, k string", [(1, "left"), (2, None), (3, None)]),
        "b": create_df(
            spark,
            "id int, k string, n int",
            [(1, "right", None), (2, "right", 7), (3, "right", None)],
        ),
    }
    joined_df = Join("ab", "a", "b", ["id"], columns=["n", "k.a"], index=["id"]).apply(
        datasets
    )
    assert (joined_df.columns, collect_rows(joined_df)) == (
        ["id", "n", "k"],
        [(1, None, "left"), (2, 7, None)],
    )


def test_query_step_accepts_full_sql_statement(spark):
    step = Query(
        "twice",
        "WITH doubled AS (SELECT * FROM pairs WHERE k RLIKE 'a{2}') SELECT n FROM doubled;",
    )
    assert collect_rows(
        step.apply({"pairs": create_df(spark, PAIR_SCHEMA, [("a", 1), ("aa", 2)])})
    ) == [(2,)]


def test_column_names_are_case_insensitive(spark, table):
    datasets = {
        "a": create_df(spark, "N int, K string", [(1, "left")]),
        "b": create_df(spark, PAIR_SCHEMA, [("right", 1)]),
    }
    assert Join("ab", "a", "b", ["n"], "outer").apply(datasets).columns == [
        "N",
        "K.a",
        "K.b",
    ]
    table.append(
        Join("ab", "a", "b", [("N", "n")], columns=["N", "k.b"]).apply(datasets),
        "joined",
    )
    assert collect_rows(table.read(spark)) == [("right", 1)]


def test_file_source_without_files_returns_no_rows(spark, exchange, tmp_path):
    source = FileSource(
        FolderInbox(str(tmp_path / "drop")), PAIR_LAYOUT, newest_only=True
    )
    assert source.read(Job("app", "job").start(spark, exchange, "dev", None)).isEmpty()


def test_file_source_reads_latest_file_and_infers_schema(spark, exchange, tmp_path):
    for age, name in enumerate(["other_9.csv", "fx_1.csv", "fx_2.csv"]):
        write_file(tmp_path / "drop", name, "ccy,rate", f"EUR,{age}.5")
        os.utime(tmp_path / "drop" / name, (1000 - age, 1000 - age))
    source = FileSource(
        FolderInbox(str(tmp_path / "drop")),
        name_pattern="fx_[datetime].csv",
        newest_only=True,
    )
    assert collect_rows(
        source.read(Job("app", "job").start(spark, exchange, "dev", None))
    ) == [("fx_1.csv", 0, "EUR", 1.5)]


def test_malformed_responses_are_reported(spark, exchange, tmp_path):
    create_df(
        spark, "body string", [('{"data": [{"n": 1}]}',), ("<html>",)]
    ).write.parquet(str(tmp_path / "dev"))
    extract = Extract(
        {"orders": ResponseSource(ParquetSource(str(tmp_path / "[env]")), "n int")}
    )
    assert read_csv_records(
        run_extract(spark, Job("app", "job", extract), exchange, "dev")
    ) == [["0", "1"]]
    assert collect_rows(
        spark.read.parquet(f"{exchange.exception_folder('app')}/job_*")
    ) == [("<html>", "Invalid JSON")]


def test_job_resumes_from_staged_output(spark, exchange, inbox, table):
    load = Load([TableTarget(table)], rules=[Rule("not_null", [0])])
    run_extract(
        spark, Job("app", "job", Extract({"pairs": SOURCE})), exchange, "dev", RUN_TIME
    )
    resumed_job = Job(
        "app",
        "job",
        Extract({"pairs": QuerySource("SELECT * FROM a_source_that_is_gone")}),
        load,
    )
    for _ in range(2):
        run_job(spark, resumed_job, exchange, "dev", RUN_TIME)
    assert collect_rows(table.read(spark)) == [("dev", 1), ('dev,\n"', 2)]
    assert (
        list_visible_names(inbox),
        list_visible_names(exchange.archive_folder("app", "job")),
    ) == ([], [STAGED_NAME])
    stages_df = exchange.run_log.runs(spark).filter("file_path IS NULL")
    assert collect_rows(stages_df, "logger", "return_status") == [
        ("extract", "SUCCESS"),
        ("load", "SUCCESS"),
    ]


def test_typed_values_round_trip_through_staging(spark, exchange, tmp_path):
    source = QuerySource(
        "SELECT 12345678.5D AS big, 1E-7D AS small, TIMESTAMP '2024-01-02 03:04:05.6' AS moment"
    )
    layout = Layout(
        [
            Field("big", "largefloat"),
            Field("small", "largefloat"),
            Field("moment", "datetime"),
        ]
    )
    table = StoredTable(
        str(tmp_path / "typed"), "big double, small double, moment timestamp_ntz"
    )
    run_job(
        spark,
        Job(
            "app",
            "job",
            Extract({"values": source}),
            Load([TableTarget(table)], layout),
        ),
        exchange,
        "dev",
    )
    assert collect_rows(table.read(spark)) == [
        (12345678.5, 1e-7, datetime(2024, 1, 2, 3, 4, 5, 600_000))
    ]


def test_file_with_wrong_encoding_is_rejected(spark, exchange, inbox, table):
    write_file(inbox, "job_1.csv", "k,n", "Zürich,1")
    (inbox / "job_2.csv").write_bytes("k,n\nZürich,2\n".encode("latin-1"))
    run_load(spark, make_load_job(TableTarget(table)), exchange, "dev")
    assert (collect_rows(table.read(spark)), list_visible_names(inbox)) == (
        [("Zürich", 1)],
        ["job_2.csv"],
    )


def test_price_load_end_to_end(spark, exchange, tmp_path):
    inbox = exchange.input_folder(jobs.APP)
    header = "ISIN|PRICE_TIME|PRICE|VOLUME|CCY"
    write_file(
        inbox,
        "a_prices_1.csv",
        header,
        "A|||1|USD",
        "",
        "A|2024-01-02|1.5|2|USD",
        "B|02-jan-2024|2|N/A|NA",
    )
    write_file(
        inbox,
        "a_prices_2.csv",
        header,
        "C|2024-01-02|1|1|USD",
        "D|2024-01-02|1,5|1|USD",
    )
    write_file(inbox, "a_fees_1.csv", "not for this job")
    table = StoredTable(str(tmp_path / "prices"), jobs.PRICE_SCHEMA)
    job = jobs.build_price_load_job(table, str(tmp_path / "out/prices_[env].csv"))

    outcomes_df = run_load(spark, job, exchange, "dev")
    assert collect_rows(
        outcomes_df, "file_path", "records", "offenders", "delivered", "message"
    ) == [
        ("a_prices_1.csv", 3, 2, 1, "SUCCESS"),
        ("a_prices_2.csv", 2, 1, 0, "Unreadable records: 1"),
    ]
    assert collect_rows(table.read(spark)) == [
        ("VENDOR", "a_prices_1.csv", 2, "B", datetime(2024, 1, 2), 2.0, None, "NA")
    ]
    [output_record] = read_csv_records(tmp_path / "out/prices_dev.csv")
    assert output_record[:4] == ["a_prices_1.csv", "2", "VENDOR", "B"]
    [report_path] = Path(exchange.exception_folder(jobs.APP)).glob("*.csv")
    assert sorted(record[-4:] for record in read_csv_records(report_path)) == [
        ["a_prices_1.csv", "0", "3", NULL_VALUE],
        ["a_prices_1.csv", "1", "1", DUPLICATE_VALUE],
        ["a_prices_2.csv", "1", "", UNREADABLE_RECORD],
    ]
    assert list_visible_names(inbox) == ["a_fees_1.csv", "a_prices_2.csv"]
    assert collect_rows(
        exchange.run_log.events(spark).dropna(subset="file_path"),
        "file_path",
        "return_status",
    ) == [
        ("a_prices_1.csv", "PROCESSING"),
        ("a_prices_1.csv", "SUCCESS"),
        ("a_prices_2.csv", "FAILURE"),
        ("a_prices_2.csv", "PROCESSING"),
    ]

    write_file(inbox, "a_prices_2.csv", header, "D|2024-01-02|1.5|1|USD")
    run_load(spark, job, exchange, "dev")
    assert collect_values(table.read(spark), "isin") == ["B", "D"]
    [backup_path] = (tmp_path / "out/_replaced").iterdir()
    assert [record[3] for record in read_csv_records(backup_path)] == ["B"]


def test_rerun_completes_interrupted_delivery_without_duplicates(
    spark, exchange, inbox, table, tmp_path
):
    second_table = StoredTable(str(tmp_path / "later"), PAIR_SCHEMA)
    job = make_load_job(
        TableTarget(table),
        FailOnceTarget(),
        TableTarget(second_table),
        rules=[Rule("not_null", ["k"])],
    )
    write_file(inbox, "job_1.csv", "k,n", "a,1", ",9")
    with pytest.raises(ConnectionError):
        run_load(spark, job, exchange, "dev")
    assert (
        table.read(spark).count(),
        second_table.read(spark).count(),
        list_visible_names(inbox),
    ) == (1, 0, ["job_1.csv"])
    assert len(list_visible_names(exchange.exception_folder("app"))) == 1
    assert (
        collect_values(exchange.run_log.runs(spark), "return_message")
        == ["ConnectionError: target is down"] * 2
    )

    write_file(inbox, "job_2.csv", "k,n", "b,2")
    run_load(spark, job, exchange, "dev")
    assert (
        collect_rows(table.read(spark))
        == collect_rows(second_table.read(spark))
        == [("a", 1), ("b", 2)]
    )
    assert list_visible_names(inbox) == []


def test_failed_batch_recovers_after_corrupt_file_is_removed(
    spark, exchange, inbox, table
):
    write_file(inbox, "job_1.csv", "k,n", "a,1")
    # Synthetic test file that is intentionally not valid gzip.
    write_file(inbox, "job_2.gz", "not compressed at all")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_load(spark, make_load_job(TableTarget(table)), exchange, "dev")
    (inbox / "job_2.gz").unlink()
    outcomes_df = run_load(spark, make_load_job(TableTarget(table)), exchange, "dev")
    assert (
        collect_values(outcomes_df, "file_path"),
        collect_rows(table.read(spark)),
    ) == (["job_1.csv"], [("a", 1)])


def test_reserved_column_name_in_header_must_be_renamed(spark, exchange, inbox, table):
    write_file(inbox, "job_1.csv", "n,Reason", "1,a")
    with pytest.raises(ValueError, match=r"\['Reason'\] itself"):
        run_load(
            spark,
            Job("app", "job", load=Load([], rules=[Rule("not_null", [0])])),
            exchange,
            "dev",
        )
    layout = Layout([Field("k", source="Reason"), Field("n", "integer")], by_name=True)
    run_load(
        spark,
        Job("app", "job", load=Load([TableTarget(table)], layout)),
        exchange,
        "dev",
    )
    assert collect_rows(table.read(spark)) == [("a", 1)]


def test_zero_byte_file_does_not_require_layout(spark, exchange, inbox, table):
    write_file(inbox, "job_1.csv")
    load = Load(
        [TableTarget(table)], rules=[Rule("primary_key", ["k"]), Rule("not_empty")]
    )
    assert collect_values(
        run_load(spark, Job("app", "job", load=load), exchange, "dev"), "message"
    ) == ["No data"]


def test_rerun_after_interrupted_archiving_writes_no_duplicates(
    spark, exchange, inbox, table
):
    class InterruptedInbox(FolderInbox):
        def retire(self, run, files, label):
            super().retire(run, files.filter("file_path = 'job_1.csv'"), label)
            raise KeyboardInterrupt

    write_file(inbox, "job_1.csv", "k,n", "a,1")
    write_file(inbox, "job_2.csv", "k,n", "b,2")
    with pytest.raises(KeyboardInterrupt):
        run_load(
            spark,
            make_load_job(TableTarget(table)),
            exchange,
            "dev",
            inbox=InterruptedInbox(str(inbox)),
        )
    run_load(spark, make_load_job(TableTarget(table)), exchange, "dev")
    assert (collect_rows(table.read(spark)), list_visible_names(inbox)) == (
        [("a", 1), ("b", 2)],
        [],
    )


@pytest.mark.parametrize(
    ("severity", "delivered", "left"),
    [
        (Severity.REPORT, [1, 2, 3], []),
        (Severity.DROP, [1, 2], []),
        (Severity.FAIL, [1], ["job_dirty.csv", "job_empty.csv"]),
    ],
)
def test_severity_controls_which_rows_are_loaded(
    spark, exchange, inbox, table, severity, delivered, left
):
    write_file(inbox, "job_clean.csv", "k,n", "a,1")
    write_file(inbox, "job_dirty.csv", "k,n", "a,2", "a,3")
    write_file(inbox, "job_empty.csv")
    rules = [Rule("unique", [0]), Rule("not_empty")]
    outcomes_df = run_load(
        spark,
        make_load_job(TableTarget(table), rules=rules, severity=severity),
        exchange,
        "dev",
    )
    assert (collect_values(table.read(spark), "n"), list_visible_names(inbox)) == (
        delivered,
        left,
    )
    assert collect_values(outcomes_df.filter("records = 0"), "message") == ["No data"]
    [report_path] = Path(exchange.exception_folder("app")).glob("job_validation_*.csv")
    assert read_csv_records(report_path) == [
        ["a", "3", "job_dirty.csv", "1", "0", DUPLICATE_VALUE]
    ]


def test_truncate_keeps_latest_file_and_is_skipped_without_new_files(
    spark, exchange, inbox, table
):
    job = make_load_job(TableTarget(table, truncate=True))
    for mtime, name in enumerate(["job_2.csv", "job_1.csv"]):
        write_file(inbox, name, "k,n", f"{name},1")
        os.utime(inbox / name, (mtime, mtime))
    for _ in range(2):
        run_load(spark, job, exchange, "dev")
        assert collect_rows(table.read(spark)) == [("job_1.csv", 1)]
    write_file(inbox, "job_3.csv", "k,n")
    run_load(spark, job, exchange, "dev")
    assert table.read(spark).isEmpty()


def test_files_are_routed_to_jobs_by_name(spark, exchange, inbox, table):
    for name in ("job_1.csv", "job_more_1.csv", "unknown_1.csv"):
        write_file(inbox, name, "k,n", f"{name},1")
    load_arrivals(
        spark,
        [make_load_job(TableTarget(table)), Job("app", "job_more", load=Load([]))],
        exchange,
        "dev",
    )
    assert (collect_values(table.read(spark), "k"), list_visible_names(inbox)) == (
        ["job_1.csv"],
        ["unknown_1.csv"],
    )


def test_landed_files_are_applied_exactly_once_across_failures_and_reruns(
    spark, exchange, table
):
    table.append(create_df(spark, PAIR_SCHEMA, [("a", 100)]), "opening")
    job = make_load_job(
        StagedTarget(table, updates=[targets.Accumulate(["k"], {"n": "n"})]),
        FailOnceTarget(),
    )
    landed_lines = [
        ("x/job_1.csv", 1, "a,1"),
        ("x/job_1.csv", 2, "a,1"),
        ("x/job_2.csv", 1, "a,10"),
    ]
    lines_df = create_df(spark, "feed_lines", landed_lines)
    with pytest.raises(ConnectionError):
        run_load(
            spark,
            job,
            exchange,
            "dev",
            inbox=TableInbox(lines_df.filter("file_path = 'x/job_1.csv'")),
        )
    for _ in range(2):
        run_load(spark, job, exchange, "dev", inbox=TableInbox(lines_df))
        assert collect_rows(table.read(spark)) == [("a", 112)]


@pytest.mark.parametrize("job", [queries.cash_movement_job, queries.load_message_job])
def test_incremental_rerun_processes_only_new_files(spark, sample_books, tmp_path, job):
    data_dir = str(tmp_path / "books")
    lines_df = read_table(spark, sample_books, "feed_lines")
    for batch_filter in ("xxhash64(file_path) < 0", "xxhash64(file_path) >= 0"):
        lines_df.filter(batch_filter).write.mode("append").parquet(
            table_path(data_dir, "feed_lines")
        )
        shutil.copyfile(
            table_path(sample_books, "cash_components"),
            table_path(data_dir, "cash_components"),
        )
        result_df = job(spark, data_dir, output=str(tmp_path / "exchange"))
    assert_matches_sql(result_df, sample_books, getattr(sql, job.__name__.upper()))
    assert len(list(tmp_path.glob("exchange/*/progress/*/finished/*"))) == 2


def test_refresh_overwrites_only_partitions_with_new_files(spark, exchange, tmp_path):
    table = PartitionedTable(
        str(tmp_path / "regions"), jobs.CURRENT_REGION_SCHEMA, "folder"
    )
    lines = [(f"{folder}/x_regions_1.csv", 1, "OLD") for folder in "abc"]
    run_load(
        spark,
        jobs.build_region_refresh_job(table),
        exchange,
        "dev",
        inbox=TableInbox(create_df(spark, "feed_lines", lines)),
    )
    lines += [("a/x_regions_2.csv", 1, "NEW"), ("b/x_regions_2.csv", 1, ",no code")]
    run_load(
        spark,
        jobs.build_region_refresh_job(table),
        exchange,
        "dev",
        inbox=TableInbox(create_df(spark, "feed_lines", lines)),
    )
    assert collect_rows(table.read(spark), "folder", "rgn_cd") == [
        ("a", "NEW"),
        ("c", "OLD"),
    ]


def test_file_and_report_targets_preserve_input_order(spark, exchange, inbox, tmp_path):
    path = str(tmp_path / "[env]_[datetime].txt")
    file_target = FileTarget(
        path,
        Dialect("|", header=["K", "N"]),
        footer={"n": "END"},
        time_format="%Y%m%d",
        offset_days=-1,
    )
    report_target = targets.ReportTarget(str(tmp_path / "outbox"), "<tr>${0}</tr>")
    write_file(inbox, "job_1.csv", "k,n", "b,2", "a,1")
    run_load(
        spark, make_load_job(file_target, report_target), exchange, "dev", RUN_TIME
    )
    assert read_part_files(tmp_path / "dev_20240630.txt") == ["K|N\nb|2\na|1\n|END\n"]
    assert collect_values(report_target.outbox.read(spark), "body") == [
        "<table><tr>b</tr><tr>a</tr></table>"
    ]


@pytest.mark.parametrize(
    ("main", "expected"),
    [
        ({}, [("'); --", 6), ("a", 3), ("a", 11)]),
        ({"execute": "SELECT * FROM {rows} WHERE n > 2"}, [("'); --", 6)]),
        ({"execute": "SELECT * FROM {rows} WHERE k RLIKE '-{2}'"}, [("'); --", 6)]),
        (
            {
                "execute": "SELECT * FROM {rows}",
                "updates": [targets.Assign(["k"], ["n"], order=["n"])],
            },
            [("a", 3)],
        ),
    ],
)
def test_staged_target_applies_stages_sequentially(spark, table, main, expected):
    table.append(create_df(spark, PAIR_SCHEMA, [("a", 1)]), "opening")
    start_sql = "SELECT k, n * 10 AS n FROM {target}"
    finish_sql = "SELECT k, n + 1 AS n FROM {target}"
    df = create_df(spark, PAIR_SCHEMA, [("a", 2), ("'); --", 5)])
    StagedTarget(table, on_start=start_sql, on_finish=finish_sql, **main).receive(
        Delivery(df, df.columns, "load", "dev")
    )
    assert collect_rows(table.read(spark)) == expected


def test_failed_stage_leaves_table_unchanged(spark, table):
    df = create_df(spark, PAIR_SCHEMA, [("a", 1)])
    table.append(df, "opening")
    target = StagedTarget(table, on_start="SELECT missing FROM {target}")
    with pytest.raises(AnalysisException):
        target.receive(Delivery(df, df.columns, "load", "dev"))
    assert collect_rows(table.read(spark)) == [("a", 1)]


def test_running_pnl_is_null_for_zero_quantity_trades(spark, tmp_path):
    write_file(
        tmp_path / "in", "trades.txt", "qty price ", "10 5 ", "0 7 ", "", "-4 6 "
    )
    write_running_pnl(spark, str(tmp_path / "in"), str(tmp_path / "trades.csv"))
    assert [record[1:] for record in read_csv_records(tmp_path / "trades.csv")] == [
        ["0", "10", "5.00", "50.00", "50.00"],
        ["1", "0", "7.00", "", ""],
        ["2", "-4", "6.00", "-24.00", "26.00"],
    ]


def test_fifo_matching_handles_long_and_short_positions(spark):
    trades = ["qty price ", "10 5 ", "5 8 ", "0 1 ", "-12 9 ", "-7 4 ", "4 3 "]
    lines_df = create_df(
        spark, "feed_lines", [("book", *line) for line in enumerate(trades)]
    )
    assert collect_rows(
        match_trades_fifo(lines_df).drop("file_path", "qty", "price")
    ) == [
        (0, 0, 0, 10, 50, 0),
        (1, 0, 0, 15, 90, 30),
        (3, 42, 42, 3, 24, 3),
        (4, -12, 30, -4, -16, 0),
        (5, 4, 34, 0, 0, 0),
    ]


@pytest.mark.parametrize("max_files", [1, 10])
def test_tables_and_outputs_are_independent_of_batch_size(
    spark, exchange, inbox, table, tmp_path, max_files
):
    upsert_target = StagedTarget(
        table, on_start="SELECT * FROM {target} WHERE k NOT IN (SELECT k FROM {rows})"
    )
    per_file_target = FileTarget(str(tmp_path / "each/[file]"))
    fixed_path_target = FileTarget(str(tmp_path / "last/out"), footer={"k": "END"})
    for mtime, records in enumerate([["a,1", "b,1"], [], ["a,2"]]):
        write_file(inbox, f"job_{mtime}.csv", "k,n", *records)
        os.utime(inbox / f"job_{mtime}.csv", (mtime, mtime))
    run_load(
        spark,
        make_load_job(
            upsert_target, per_file_target, fixed_path_target, max_files=max_files
        ),
        exchange,
        "dev",
    )
    assert collect_rows(table.read(spark)) == [("a", 2), ("b", 1)]
    outputs = [
        read_part_files(tmp_path / "each" / name)
        for name in list_visible_names(tmp_path / "each")
    ]
    assert outputs == [["k,n\na,1\nb,1\n"], ["k,n\n"], ["k,n\na,2\n"]]
    assert (
        read_part_files(tmp_path / "last/out"),
        len(list_visible_names(tmp_path / "last/_replaced")),
    ) == (["k,n\na,2\nEND,\n"], 2)


def test_file_with_numeric_overflow_is_forwarded_with_raw_values(
    spark, exchange, tmp_path
):
    inbox = exchange.input_folder(jobs.APP)
    header = "ISIN|PRICE_TIME|PRICE|VOLUME|CCY"
    write_file(
        inbox,
        "a_prices_1.csv",
        header,
        "A,B|02-jan-2024|007|-00|",
        "|||1|USD",
        "C||100000000.250|10|N/A",
    )
    write_file(
        inbox, "a_prices_2.csv", header, "D||1,50|007|", "E||2.0|99999999999999999999|"
    )
    write_file(inbox, "a_prices_3.csv", header, "F||1,50|1|")
    run_job(
        spark,
        jobs.build_price_forwarding_job(str(tmp_path / "out/[file]")),
        exchange,
        "dev",
    )
    assert [
        read_part_files(tmp_path / "out" / name)[0].splitlines()[1:]
        for name in list_visible_names(tmp_path / "out")
    ] == [
        ['"A,B",2024-01-02 00:00:00,7.0,0,', "C,,100000000.25,10,", "TRAILER,,,,"],
        ['D,,"1,50",007,', "E,,2.0,99999999999999999999,", "TRAILER,,,,"],
    ]
    assert list_visible_names(inbox) == ["a_prices_3.csv"]


def test_lot_is_repriced_by_each_quote_outside_tolerance_of_current_price(
    spark, exchange, tmp_path
):
    lot = {
        "iv_id": 1,
        "position_date": date(2024, 1, 2),
        "mid_position": 3,
        "exch_rate_market": Decimal("0.5"),
    }
    lots = [
        lot | {"mid_price_local": Decimal(100)},
        lot | {"mid_position": None},
        lot | {"iv_id": 2},
    ]
    positions_df = create_df(spark, "positions", lots).selectExpr("*", "0L AS updates")
    table = StoredTable.starting_with(str(tmp_path / "positions"), positions_df)
    for index, price in enumerate(["101", "101.025", "100.5"]):
        write_file(
            exchange.input_folder(jobs.APP),
            f"a_prices_{index}.csv",
            "header",
            f"X|2024-01-02|{price}|1|USD",
        )
    run_job(
        spark,
        jobs.build_repricing_job(
            table, create_df(spark, "iv_id bigint, isin string", [(1, "X")] * 2)
        ),
        exchange,
        "dev",
    )
    assert collect_rows(
        table.read(spark), "updates", "mid_price_local", "mid_market_value"
    ) == [
        (0, None, None),
        (1, Decimal("101.00"), None),
        (1, Decimal("101.03"), Decimal("151.55")),
    ]


def test_sql_scripts_and_templates_are_read_from_files_at_run_time(
    spark, exchange, table, tmp_path
):
    file_contents = {
        "dev.sql": "SELECT '{ENV} é' AS k, 1 AS n;",
        "end": "SELECT k, n + 1 AS n FROM {target}",
        "m": "<${1}/>",
    }
    query_script, finish_script, template = (
        Script(str(tmp_path / name)) for name in ("[env].sql", "end", "m")
    )
    message_target = targets.MessageTarget(str(tmp_path / "outbox"), template)
    load = Load([StagedTarget(table, on_finish=finish_script), message_target])
    job = Job("app", "job", Extract({"pairs": QuerySource(query_script)}), load)
    for (name, text), encoding in zip(
        file_contents.items(), ["utf-16", "utf-8-sig", "ascii"], strict=True
    ):
        (tmp_path / name).write_text(text, encoding)
    run_job(spark, job, exchange, "dev")
    assert collect_rows(table.read(spark)) == [("dev é", 2)]
    assert "<1/>" in collect_values(message_target.outbox.read(spark), "envelope")[0]


def test_custody_statements_are_rendered_with_latest_template_per_app(spark, tmp_path):
    statement_lines = [
        "Title",
        "",
        "Date",
        "",
        "QUANTITY;FUND",
        "n/a;F",
        "",
        "5;unknown",
    ]
    older_time = datetime(2024, 1, 1)
    newer_time = datetime(2024, 1, 2)
    tables = {
        "feed_lines": [
            (f"exchange/{app}/input/x_custody_1", *line)
            for app in "abcd"
            for line in enumerate(statement_lines)
        ],
        "funds": [{"code": "F", "name": 'A & "${0}"'}],
        "stored_files": [
            ("exchange/a/template/old", older_time, b"old"),
            (
                "exchange/a/template/1",
                newer_time,
                "<m>${1}\r\n|${4}</m>".encode("utf-16"),
            ),
            ("exchange/a/template/2", newer_time, b"tied"),
            ("exchange/b/template/1", newer_time, b"${5}"),
            ("exchange/c/template/1", newer_time, b"\xff"),
            ("exchange/d/template/1", newer_time, None),
        ],
    }
    for name, rows in tables.items():
        create_df(spark, name, rows).write.parquet(table_path(str(tmp_path), name))
    lots_df = queries.stored_script_job(
        spark, str(tmp_path), output=str(tmp_path / "exchange")
    )
    assert [
        row[2:]
        for row in collect_rows(
            lots_df, "file_path", "row_index", "template_path", "status", "message"
        )
    ] == [
        ("exchange/a/template/1", "SUCCESS", '<m>A &amp; "${0}"|</m>'),
        ("exchange/a/template/1", "SUCCESS", "<m>|5</m>"),
        *[("exchange/b/template/1", "FAILURE", None)] * 2,
        *[("exchange/c/template/1", "FAILURE", None)] * 2,
        *[(None, "FAILURE", None)] * 2,
    ]
    runs_df = (
        Exchange(str(tmp_path / "exchange"))
        .run_log.runs(spark)
        .filter("file_path LIKE '%custody%'")
    )
    assert collect_values(runs_df, "return_status") == ["FAILURE"] * 3 + ["SUCCESS"]


def test_rerun_after_interruption_moves_only_remaining_outputs(
    spark, exchange, inbox, tmp_path, monkeypatch
):
    job = make_load_job(
        FileTarget(str(tmp_path / "out/[datetime]/[file]"), time_format="%d")
    )
    original_replace_all = storage.replace_all

    def move_first_then_interrupt(session, moves):
        original_replace_all(session, moves[:1])
        raise KeyboardInterrupt

    for index in (1, 2):
        write_file(inbox, f"job_{index}.csv", "k,n", f"a,{index}")
    with monkeypatch.context() as patch:
        patch.setattr(storage, "replace_all", move_first_then_interrupt)
        with pytest.raises(KeyboardInterrupt):
            run_load(spark, job, exchange, "dev", RUN_TIME)
    run_load(spark, job, exchange, "dev", RUN_TIME + timedelta(days=1))
    assert [list_visible_names(tmp_path / "out" / day) for day in ("01", "02")] == [
        ["job_1.csv"],
        ["job_2.csv"],
    ]
