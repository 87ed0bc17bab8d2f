"""Skew, shuffle and pushdown tests. In the skew tests, a third of the rows share one key and must not land in one task."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from fundloom.feeds.layouts import FEES
from fundloom.feeds.trades import compute_running_pnl
from fundloom.funds import extracts, movements, snapshots
from fundloom.funds import queries as funds
from fundloom.operators import groups, joins, ordering, overlap, updates, validation
from fundloom.plans.inbox import TableInbox, get_distinct_files
from fundloom.plans.job import Job
from fundloom.plans.load import get_accepted_records
from fundloom.plans.run_log import SUCCESS
from fundloom.plans.sources import FileSource
from fundloom.session import materialize, materialize_keys, settings
from fundloom.sinks.messages import pack_envelopes
from fundloom.sources.lines import with_file_row_index
from fundloom.sources.tables import read_table
from tests.support import CLUSTER_LIKE_CONF, create_df, collect_rows, collect_values

ROW_COUNT = 600_000

# Broadcast joins are disabled, and the AQE skew thresholds are scaled down to match the test data.
SCALED_DOWN_CONF = CLUSTER_LIKE_CONF | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
}


def to_feed_lines(rows):
    return rows.selectExpr(
        "concat_ws('-', 'file', key) AS file_path",
        "id + 1 AS line_no",
        "'1 2.50' AS line_text",
    )


def get_max_id_per_key(rows):
    return rows.groupBy("key").agg(F.max("id").alias("last"))


def as_delivered_envelopes(rows):
    lines_df = to_feed_lines(rows)
    file_status_df = materialize(
        get_distinct_files(lines_df).withColumn("status", lit(SUCCESS))
    )
    accepted_df = get_accepted_records(
        lines_df, file_status_df, validation.Severity.REPORT
    )
    return pack_envelopes(
        accepted_df, "${0}", ["line_text"], ["file_path"], "line_no", batch_size=1
    )


OPERATORS = {
    "group total": lambda rows: groups.with_group_total(rows, "total", "id", ["key"]),
    "repeats": lambda rows: groups.flag_duplicates(rows, "repeat", ["key"], "id"),
    "validation": lambda rows: validation.flag_violations(
        rows, [validation.Rule("primary_key", ["key"])], "id"
    ),
    "update": lambda rows: updates.update_by_key(
        rows.fillna(-1), rows.fillna(-1), ["key"], ["value"], ["id"]
    ),
    "outer join": lambda rows: joins.join_datasets(
        get_max_id_per_key(rows), rows, ["key"], "outer"
    ),
    "running sum": lambda rows: ordering.with_running_sum(
        rows, "total", "value", ["key"], ["id"]
    ),
    "subtotals": lambda rows: ordering.with_running_sum(
        rows, "all", "value", [], ["id"], subtotals={"own": ["key"]}
    ),
    "next event": lambda rows: ordering.with_next_event(
        rows, "next", ["key"], ["id"], col("id") % 100 == 0
    ),
    "global ordinal": lambda rows: ordering.with_row_index(
        rows, "place", [], ["key", "id"]
    ),
    "place in file": lambda rows: with_file_row_index(to_feed_lines(rows), "place"),
    "profit and loss": lambda rows: compute_running_pnl(to_feed_lines(rows)),
    "envelopes": as_delivered_envelopes,
}


def measure_max_task_fraction(spark, operator):
    columns = ["id", "IF(id % 3 = 0, NULL, id % 5000) AS key", "-id AS value"]
    skewed_df = spark.range(ROW_COUNT, numPartitions=16).selectExpr(*columns)
    with settings(spark, SCALED_DOWN_CONF):
        result_df = operator(skewed_df)
        tasks_df = result_df.select(
            spark_partition_id().alias("task"), F.hash(*result_df.columns).alias("hash")
        )
        row_counts = [
            row["rows"]
            for row in tasks_df.groupBy("task")
            .agg(count("*").alias("rows"), F.max("hash"))
            .collect()
        ]
    assert sum(row_counts) == ROW_COUNT
    return max(row_counts) / ROW_COUNT


@pytest.mark.parametrize("name", OPERATORS)
def test_skewed_key_is_distributed_across_tasks(spark, name):
    assert measure_max_task_fraction(spark, OPERATORS[name]) < 1 / 8


@pytest.mark.parametrize(
    "plain_form",
    [
        lambda rows: rows.join(get_max_id_per_key(rows), "key", "left"),
        lambda rows: rows.withColumn("total", expr("sum(id) OVER (PARTITION BY key)")),
    ],
)
def test_naive_join_or_window_remains_skewed(spark, plain_form):
    assert measure_max_task_fraction(spark, plain_form) >= 1 / 3


def test_predicate_pushdown_and_column_pruning(
    spark, sample_books, capsys, monkeypatch
):
    def explain_and_materialize(rows, **options):
        rows.explain("formatted")
        return materialize(rows, **options)

    monkeypatch.setattr(extracts, "materialize", explain_and_materialize)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        fund_df = funds.fund_positions(spark, sample_books, fund="F0000001")
        fund_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(total_fund_code,F0000001)" in plan
    assert "EqualTo(ivct_code,SECTOR)" in plan
    assert "loaded_at" not in plan
    assert set(collect_values(fund_df, "total_fund_code")) == {"F0000001"}


def shuffled_rows(rows):
    """Execute `rows` with broadcast joins disabled and return the total number of shuffle records written."""

    def count_shuffle_records(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return count_shuffle_records(
                node.plan() if name.endswith("QueryStage") else node.executedPlan()
            )
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return node_records + sum(
            count_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    with settings(rows.sparkSession, CLUSTER_LIKE_CONF):
        execution = rows.select("*")._jdf.queryExecution()
        execution.toRdd().count()
    return count_shuffle_records(execution.executedPlan())


def test_snapshot_date_pruning_reduces_shuffle(spark, large_books, capsys, monkeypatch):
    monkeypatch.setattr(snapshots, "BROADCAST_KEYS", 100)
    positions_df = read_table(spark, large_books, "positions")
    latest_df = materialize(snapshots.get_latest_snapshots(positions_df))
    pruned_df = snapshots.get_snapshot_rows(positions_df, latest_df)
    baseline_df = positions_df.join(latest_df, snapshots.SNAPSHOT_KEY, "left_semi")
    assert 0 < shuffled_rows(pruned_df) < shuffled_rows(baseline_df) / 8
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        pruned_df.explain()
    scans = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "positions.parquet" in line
    ]
    assert len(scans) == 2 and all(
        re.search(r"(In|EqualTo)\(position_date", scan) for scan in scans
    )
    assert collect_rows(pruned_df) == collect_rows(baseline_df)


def test_overlap_shuffle_scales_linearly_with_fund_count(spark, monkeypatch):
    intermediate_dfs = []
    monkeypatch.setattr(
        overlap,
        "materialize",
        lambda rows: intermediate_dfs.append(rows) or materialize(rows),
    )

    def measure_shuffle(fund_count):
        holdings = [
            (fund, item)
            for fund in range(fund_count)
            for item in random.Random(fund).sample(range(100), 20)
        ]
        intermediate_dfs.clear()
        result_df = overlap.find_top_overlaps(
            create_df(spark, "owner int, item int", holdings), 5
        )
        return sum(map(shuffled_rows, [*intermediate_dfs, result_df]))

    assert measure_shuffle(2000) < 2.5 * measure_shuffle(1000)


@pytest.mark.parametrize("instruments", [4_000, 16_000])
def test_holdings_per_task_stay_bounded_as_fund_grows(spark, monkeypatch, instruments):
    monkeypatch.setattr(movements, "LOTS_PER_TASK", 1000)
    positions_df = spark.range(3 * instruments, numPartitions=1).selectExpr(
        "'giant' AS total_fund_code",
        "DATE '2024-01-01' + int(id % 3) AS position_date",
        "'17:00' AS position_time",
        "'Y' AS official_yn",
        "id DIV 3 AS iv_id",
        "id AS mid_position",
    )
    with settings(spark, CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "2"}):
        holdings_df = movements.aggregate_with_previous_day(
            materialize(positions_df), {"quantity": col("mid_position")}
        )
        incremented_df = holdings_df.filter("quantity = previous_quantity + 1")
        row_counts = collect_values(
            incremented_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert sum(row_counts) == 2 * instruments
    assert max(row_counts) <= 1000


def test_file_source_keyword_filter_is_pushed_down_to_every_scan(
    spark, sample_books, exchange, capsys
):
    source = FileSource(
        TableInbox(read_table(spark, sample_books, "feed_lines")),
        FEES.layout,
        FEES.keyword,
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        source.read(Job("app", "job").start(spark, exchange, "dev", None)).explain()
    scans = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "feed_lines.parquet" in line
    ]
    assert scans and all("StringContains(file_path,_fees_)" in scan for scan in scans)


@pytest.mark.parametrize(
    ("limit", "join"), [(1 << 20, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_keys_are_broadcast_only_within_size_limit(
    spark, capsys, monkeypatch, limit, join
):
    monkeypatch.setattr("fundloom.session.KEY_BROADCAST_BYTES", limit)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        spark.range(10_000).join(materialize_keys(spark.range(1000)), "id").explain()
    assert join in capsys.readouterr().out
