"""Compare each built-in report with its reference SQL on the sample and edge-case datasets."""

import re
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from importlib import import_module
from itertools import product

import pytest

from fundloom import session as sessions
from fundloom.monitoring.queries import failure_mail
from fundloom.reports import REPORT_DOMAINS, get_all_reports, get_domain_reports
from fundloom.session import settings
from tests.support import CLUSTER_LIKE_CONF, assert_matches_sql, assert_same_rows

REFERENCE_SQL = {
    name: sql
    for domain in REPORT_DOMAINS
    for name in get_domain_reports(domain)
    if (sql := getattr(import_module(f"fundloom.{domain}.sql"), name.upper(), None))
}
TESTED_ELSEWHERE = {
    "approx_distinct_holdings",
    "approx_frequent_keys",
    "approx_value_quantiles",
    "decoded_scripts",
    "fund_peer_clusters",
    "income_forecast",
    "run_failure_risk",
    "stored_script_job",
}
REPORTS_WITH_POSSIBLY_EMPTY_STEPS = [
    "configured_job_run",
    "fund_extracts_publish",
    "fund_look_through",
    "instrument_identity_clusters",
    "position_reprice_job",
    "positions_incremental_merge",
    "realised_pnl",
    "region_refresh_job",
    "running_balances",
    *get_domain_reports("streaming"),
]
CASES = [
    *product(["sample_books", "awkward_books"], REFERENCE_SQL),
    *product(["empty_books"], REPORTS_WITH_POSSIBLY_EMPTY_STEPS),
]
# The edge-case dataset has timestamps in this time zone's DST gap, which must not affect the results.
SESSION_SETTINGS = {
    "awkward_books": CLUSTER_LIKE_CONF
    | {"spark.sql.session.timeZone": "America/New_York"}
}
CONCURRENT_REPORTS = 6


def test_every_report_is_covered():
    assert set(get_all_reports()) == set(REFERENCE_SQL) | TESTED_ELSEWHERE


@pytest.mark.parametrize(
    "other",
    [[(1, 0.5)], [(1, 0.5), (2, 0.5)], [(1, 0.5), (1, 0.501)], [(1, 0.5), (1, None)]],
)
def test_assert_same_rows_detects_differences(other):
    assert_same_rows(
        [(None, Decimal("1.0")), (1, None)], [(1, None), (None, Decimal("1.00"))]
    )
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 0.5), (1, 0.5)], other)


def assert_scalable_plan(df):
    """Assert that the physical plan has no Cartesian products, nested loop joins or Python UDFs.

    Applies to both a report's result and every intermediate DataFrame it materializes.
    """
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython",
        df._jdf.queryExecution().sparkPlan().toString(),
    )


@pytest.fixture(scope="module")
def started(request, spark):
    """Submit the selected comparisons and yield their futures, keyed by (source, name).

    They run concurrently in separate Spark sessions because a single comparison leaves most cores idle.
    """

    def store_with_plan_check(df, options):
        assert_scalable_plan(df)
        return original_store(df, options)

    def run_comparison(name, books, session_settings):
        session = spark.newSession()
        with settings(session, session_settings):
            report_df = get_all_reports()[name](session, books)
            assert_matches_sql(report_df, books, REFERENCE_SQL[name])
        return report_df

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_report_matches_its_sql
    ]
    pool = ThreadPoolExecutor(CONCURRENT_REPORTS)
    original_store = sessions._store
    monkeypatch = pytest.MonkeyPatch()
    monkeypatch.setattr(sessions, "_store", store_with_plan_check)
    yield {
        (source, name): pool.submit(
            run_comparison,
            name,
            request.getfixturevalue(source),
            SESSION_SETTINGS.get(source, {}),
        )
        for source, name in ((case["source"], case["name"]) for case in selected)
    }
    pool.shutdown(cancel_futures=True)
    monkeypatch.undo()


@pytest.mark.parametrize(("source", "name"), CASES)
def test_report_matches_its_sql(started, source, name):
    assert_scalable_plan(started.pop((source, name)).result())


def test_failure_mail_pagination_preserves_failure_count(spark, sample_books):
    unpaginated, pages = (
        failure_mail(spark, sample_books, rows_per_page=size).collect()
        for size in (None, 2)
    )
    assert (
        max(page.failures for page in pages)
        == 2
        < max(mail.failures for mail in unpaginated)
    )
    assert sum(page.failures for page in pages) == sum(
        mail.failures for mail in unpaginated
    )
