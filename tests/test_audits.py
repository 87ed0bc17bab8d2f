"""Tests for the audit reports on ledger entries, orders, feed headers and jobs, using hand-computed cases."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

from fundloom.feeds.orders import compute_order_lifecycles
from fundloom.feeds.queries import feed_header_changes
from fundloom.ledger.entries import VERSION_CHAIN_KEY, GROSS_AMOUNT, find_amendments
from fundloom.monitoring.runs import flag_overdue_stages
from fundloom.sources.tables import table_path
from tests.support import create_df, collect_rows

MIDNIGHT = datetime(2024, 7, 1)


def test_amendment_is_compared_with_previous_version(spark):
    def make_version(transaction_id, chain_id, day, status, amount):
        entry = {
            "id": transaction_id,
            VERSION_CHAIN_KEY: chain_id,
            "transaction_date": date(2024, 1, day),
        }
        return entry | {"tst_code": status, GROSS_AMOUNT: Decimal(amount)}

    amended = [
        make_version(9, 1, 20, "VOID", 70),
        make_version(1, 1, 1, "OK", 100),
        make_version(4, 1, 3, "OK", 70),
    ]
    unamended = [
        make_version(2, 2, 1, "OK", 5),
        make_version(5, None, 1, "OK", 5),
        make_version(6, None, 2, "OK", 6),
    ]
    result = find_amendments(create_df(spark, "fund_transactions", amended + unamended))
    assert collect_rows(result.drop(VERSION_CHAIN_KEY, "fund_code")) == [
        (4, 1, 2, GROSS_AMOUNT, -30),
        (9, 4, 17, "tst_code", 0),
    ]


def test_order_lifecycle_ends_at_first_terminal_state(spark):
    def timestamp_at(second):
        return MIDNIGHT + timedelta(seconds=second)

    def make_response(second, order_id, state, **extra_fields):
        return (
            second,
            timestamp_at(second),
            json.dumps(
                {"data": [{"orderId": order_id, "state": state, **extra_fields}]}
            ),
        )

    responses = [
        make_response(0, "A", "NEW"),
        make_response(5, "A", "PARTIAL", execution={"price": 1.5}),
        make_response(9, "A", "FILLED"),
        make_response(20, "A", "PARTIAL"),
        make_response(30, "A", "FILLED"),
        make_response(7, "B", "NEW"),
    ]
    assert collect_rows(
        compute_order_lifecycles(create_df(spark, "api_responses", responses))
    ) == [
        ("A", 5, timestamp_at(0), timestamp_at(5), timestamp_at(9), 9, True),
        ("B", 1, timestamp_at(7), None, None, None, False),
    ]


def test_header_is_compared_only_with_previous_header_of_same_job(spark, tmp_path):
    headers = {
        "in/a_fees_1.csv": "FUND,FEE,CCY",
        "in/a_fees_2.csv": "FUND,CCY,NOTE",
        "in/b_fees_3.csv": "OTHER",
    }
    lines_df = create_df(
        spark, "feed_lines", [(path, 0, header) for path, header in headers.items()]
    )
    lines_df.write.parquet(table_path(str(tmp_path), "feed_lines"))
    assert collect_rows(feed_header_changes(spark, str(tmp_path))) == [
        ("in/a_fees_2.csv", "CCY", "CHANGED", 2, 1),
        ("in/a_fees_2.csv", "FEE", "REMOVED", 1, None),
        ("in/a_fees_2.csv", "NOTE", "ADDED", None, 2),
    ]


def test_overdue_flag_uses_per_job_run_interval(spark):
    hours_ago = {"hourly": [5, 4, 3, -1], "daily": [51, 27, 3], "once": [100]}
    runs = [
        {
            "process_id": job,
            "logger": "load",
            "update_timestamp": MIDNIGHT - timedelta(hours=hours),
        }
        for job, offsets in hours_ago.items()
        for hours in offsets
    ]
    assert collect_rows(
        flag_overdue_stages(create_df(spark, "run_log", runs), MIDNIGHT.date()).drop(
            "logger"
        )
    ) == [
        ("daily", 180, 1440, False),
        ("hourly", 180, 60, True),
        ("once", 6000, None, None),
    ]
