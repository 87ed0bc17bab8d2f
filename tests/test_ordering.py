"""Test the ordering operators against plain Python implementations, using groups that span many blocks."""

import random
import statistics
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor

from fundloom.operators import ordering
from fundloom.session import settings
from tests.support import CLUSTER_LIKE_CONF, create_df, sort_rows, collect_rows

RNG = random.Random(3)
ROWS = [
    (
        RNG.choice(["hot", "hot", "hot", None, "", "cold"]),
        position,
        RNG.choice([None, 0, *range(-9, 9)]),
    )
    for position in RNG.sample(range(-500, 500), 400)
] + [("single", 0, None)]
GROUPS = [list(rows) for _, rows in groupby(sort_rows(ROWS), key=lambda row: row[0])]


@pytest.fixture
def rows(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield create_df(spark, "key string, place bigint, value int", ROWS)


@pytest.fixture(params=["sampled ranges", "given blocks"])
def block(spark, request):
    return floor(col("place") / 7) if request.param == "given blocks" else None


def test_row_index_is_consecutive_within_each_group(rows, block):
    result_df = ordering.with_row_index(rows, "n", ["key"], ["place"], block=block)
    assert collect_rows(result_df) == [
        (*row, index) for group in GROUPS for index, row in enumerate(group)
    ]


def test_row_index_is_global_without_partition_keys(rows):
    result_df = ordering.with_row_index(rows, "n", [], ["key", desc("place")])
    expected = [row for group in GROUPS for row in reversed(group)]
    assert collect_rows(result_df, "n", *rows.columns) == [
        (index, *row) for index, row in enumerate(expected)
    ]


def test_running_sum_skips_nulls_and_resumes(rows, block):
    expected = [
        (
            *row,
            (
                None
                if row[2] is None
                else sum(value or 0 for _, _, value in group[: index + 1])
            ),
        )
        for group in GROUPS
        for index, row in enumerate(group)
    ]
    assert (
        collect_rows(
            ordering.with_running_sum(
                rows, "total", "value", ["key"], ["place"], block=block
            )
        )
        == expected
    )


def test_running_total_and_subtotals_share_one_shuffle(rows, capsys):
    result_df = ordering.with_running_sum(
        rows, "total", "value", [], ["place", "key"], subtotals={"of_key": ["key"]}
    )
    total, subtotals, expected = 0, Counter(), []
    for position, key, value in sort_rows(
        (position, key, value) for key, position, value in ROWS
    ):
        total += value or 0
        subtotals[key] += value or 0
        expected.append(
            (
                key,
                position,
                value,
                *((None, None) if value is None else (total, subtotals[key])),
            )
        )
    result_df.explain()
    assert capsys.readouterr().out.partition("Union")[0].count("Exchange") == 1
    assert collect_rows(result_df) == sort_rows(expected)


def test_exclusive_running_aggregate_excludes_current_row(rows, block):
    aggregates = {"highest": ordering.RunningAggregate(F.max, col("value"))}
    expected = [
        (
            *row,
            max(
                (value for _, _, value in group[:index] if value is not None),
                default=None,
            ),
        )
        for group in GROUPS
        for index, row in enumerate(group)
    ]
    assert (
        collect_rows(
            ordering.running(
                rows, ["key"], ["place"], aggregates, inclusive=False, block=block
            )
        )
        == expected
    )


def test_next_event_is_found_across_blocks(rows):
    result_df = ordering.with_next_event(
        rows, "next", ["key"], ["place"], col("value") == 8
    )
    expected = [
        (
            *row,
            next(
                (position for _, position, value in group[index:] if value == 8), None
            ),
        )
        for group in GROUPS
        for index, row in enumerate(group)
    ]
    assert collect_rows(result_df, *rows.columns, "next.place") == expected


def test_lower_median_matches_median_low(rows):
    values_by_key = {
        group[0][0]: [value for _, _, value in group if value is not None]
        for group in GROUPS
    }
    expected = [
        (key, statistics.median_low(values), len(values))
        for key, values in values_by_key.items()
        if values
    ]
    assert (
        collect_rows(ordering.compute_lower_median(rows, ["key"], "value")) == expected
    )
