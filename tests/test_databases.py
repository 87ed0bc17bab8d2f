"""Tests for the JDBC source and sink, using the embedded Derby database that ships with Spark."""

import uuid

import pytest
from fundloom.plans.run_log import redact_secrets
from fundloom.plans.targets import Accumulate, Assign, Delivery
from tests.support import create_df, collect_rows, collect_values

# Dummy credential used only in tests.
PASSWORD = "made-up-password"


@pytest.fixture
def delivery(spark):
    df = create_df(
        spark,
        "k int, n int, place int",
        [(1, 5, 0), (1, 6, 1), (2, None, 2), (3, 7, 3), (None, 8, 4)],
    )
    return Delivery(df, ["k", "n"], "load", "dev")


def list_related_tables(spark, table):
    tables_df = table.database.query(
        spark, "SELECT tablename FROM sys.systables WHERE tabletype = 'T'", "dev"
    )
    return collect_values(tables_df, "tablename")


@pytest.mark.parametrize(
    "url",
    [
        "jdbc:x://h;PWD={{a;{0}}};b=1",
        "jdbc:x://h?password={0}&b=1",
        "jdbc:x://me:{0}@h/db",
        "jdbc:x:thin:me/{0}@h:1:db",
    ],
)
def test_secrets_in_connection_strings_are_redacted(url):
    redacted = redact_secrets(f"Cannot open {url.format(PASSWORD)} now")
    assert PASSWORD not in redacted
    assert redacted.startswith("Cannot open jdbc:x")
    assert redacted.endswith(" now")
