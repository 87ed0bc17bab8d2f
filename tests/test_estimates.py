"""Tests that check approximate reports against exact results and ML reports against held-out data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from fundloom.funds import peers
from fundloom.funds import queries as funds
from fundloom.funds import sql as funds_sql
from fundloom.ledger import forecast
from fundloom.ledger import queries as ledger
from fundloom.ledger.sql import INCOME_TO_FORECAST
from fundloom.monitoring import queries as monitoring
from fundloom.monitoring import risk
from fundloom.operators import sketches
from fundloom.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_records,
    create_df,
    collect_rows,
    run_sql,
)


def test_distinct_estimates_are_within_five_percent(spark, books):
    _, exact = run_sql(
        books,
        """
        SELECT position_date, count(*), count(DISTINCT iv_id), count(DISTINCT (total_fund_code, iv_id))
        FROM positions WHERE iv_id IS NOT NULL GROUP BY ROLLUP (position_date)
        """,
    )
    estimates = {
        row[0]: row[1:]
        for row in funds.approx_distinct_holdings(spark, books).collect()
    }
    assert len(estimates) == len(exact)
    for day, row_count, *distinct_counts in exact:
        assert estimates[day][0] == row_count
        assert list(estimates[day][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, books):
    value_expr = funds_sql.MARKET_VALUE_EXPR
    _, daily_rows = run_sql(
        books,
        f"SELECT position_date, list({value_expr}) FROM positions WHERE {value_expr} NOTNULL GROUP BY ALL",
    )
    values_by_day = {day: sorted(amounts) for day, amounts in daily_rows}
    estimates = collect_rows(funds.approx_value_quantiles(spark, books))
    assert [row[:2] for row in estimates] == [
        (day, pct) for day in sorted(values_by_day) for pct in (1, 25, 50, 75, 99)
    ]
    for day, percentile, count, estimate in estimates:
        min_rank = bisect_left(values_by_day[day], estimate) + 1
        max_rank = bisect_right(values_by_day[day], estimate)
        tolerance = count / 1000 + 1
        assert count == len(values_by_day[day])
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_frequent_keys_are_exactly_those_meeting_frequency_threshold(spark, books):
    expected_sql = " UNION ALL ".join(f"""
        SELECT '{name}' AS column_name, {name}::VARCHAR AS key_value, count(*) AS estimated_rows,
               (SELECT count(*) FROM positions) AS total_rows
        FROM positions GROUP BY {name} HAVING count(*) * 100 >= (SELECT count(*) FROM positions)
        """ for name in ("total_fund_code", "iv_id", "issuer", "secid"))
    assert_matches_sql(funds.approx_frequent_keys(spark, books), books, expected_sql)


def test_sketches_stay_within_error_bounds_after_compression(spark):
    size = 600_000
    df = spark.range(size, numPartitions=6).selectExpr(
        "1 AS day",
        "id",
        f"CAST(9999999999000000 + (id * 7919 % {size}) / 100BD AS decimal(18,2)) AS amount",
        "CASE WHEN id >= 593000 THEN 'late' WHEN id % 3 = 0 THEN NULL ELSE string(id) END AS key",
    )
    for row in sketches.estimate_distinct(df, "day", {"ids": ["id"]}).collect():
        assert row.ids == pytest.approx(size, rel=0.05)
    for row in sketches.estimate_percentiles(
        df, ["day"], "amount", [1, 50, 99]
    ).collect():
        assert (
            abs((row.amount - 9999999999000000) * 100 - size * row.percentile // 100)
            <= size / 1000
        )
    frequent_df = sketches.find_frequent_values(df, ["key"])
    assert collect_rows(frequent_df) == [
        ("key", None, 197_667, size),
        ("key", "late", 7000, size),
    ]


def build_sector_vectors(books):
    _, shares = run_sql(
        books,
        f"""
        SELECT total_fund_code, ivcg1_display_description AS sector,
               sum(market_value) / sum(sum(market_value)) OVER (PARTITION BY total_fund_code)
        FROM ({funds_sql.LATEST_HOLDINGS}) h JOIN iv_class_members ON {funds_sql.SECTOR_JOIN_CONDITION}
        WHERE market_value > 0 AND sector IS NOT NULL GROUP BY total_fund_code, sector
        """,
    )
    sectors = sorted({sector for _, sector, _ in shares})
    vectors = defaultdict(lambda: np.zeros(len(sectors)))
    for fund, sector, share in shares:
        vectors[fund][sectors.index(sector)] = share
    return sectors, vectors


@pytest.mark.parametrize("source", ["large_books", "awkward_books"])
def test_peer_clusters_are_compact_with_exact_centroid_distances(
    spark, request, tmp_path, source
):
    books = request.getfixturevalue(source)
    sectors, vectors_by_fund = build_sector_vectors(books)
    result = funds.fund_peer_clusters(spark, books, output=str(tmp_path)).collect()
    assert sorted(row.total_fund_code for row in result) == sorted(vectors_by_fund)

    vectors = np.array([vectors_by_fund[row.total_fund_code] for row in result])
    groups = np.array([row.peer_group for row in result])
    centroids = {group: vectors[groups == group].mean(axis=0) for group in set(groups)}
    assigned_distances = np.linalg.norm(
        vectors - [centroids[group] for group in groups], axis=1
    )
    nearest_distances = np.min(
        [np.linalg.norm(vectors - centroid, axis=1) for centroid in centroids.values()],
        axis=0,
    )
    assert set(centroids) <= set(range(8))
    assert [row.sectors for row in result] == list(np.count_nonzero(vectors, axis=1))
    assert [row.distance for row in result] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(assigned_distances <= nearest_distances + 1e-12) >= 0.95
    assert np.sum(assigned_distances**2) <= 0.6 * np.sum(
        (vectors - vectors.mean(axis=0)) ** 2
    )
    for group, sector, share in spark.read.parquet(
        str(tmp_path / "group_means")
    ).collect():
        assert share == pytest.approx(centroids[group][sectors.index(sector)])


def test_income_forecast_covers_every_holding(spark, books):
    result = ledger.income_forecast(spark, books)
    assert_matches_sql(result.drop("forecast"), books, INCOME_TO_FORECAST)
    assert all(0 <= row.forecast < float("inf") for row in result.collect())


def test_income_forecast_outperforms_half_of_last_year_baseline(
    spark, large_books, tmp_path
):
    result = ledger.income_forecast(spark, large_books, output=str(tmp_path)).filter(
        "last_year > 0"
    )
    last_year, actual, predicted = np.array(
        collect_rows(result, "last_year", "actual", "forecast"), dtype=float
    ).T
    errors = [
        np.mean(np.abs(estimate - actual) / last_year)
        for estimate in (predicted, last_year / 2)
    ]
    assert errors[0] <= 0.85 * errors[1]
    [reported_metrics] = read_csv_records(tmp_path / "errors.csv")
    assert list(map(float, reported_metrics)) == pytest.approx([len(actual), *errors])
    assert not spark.read.parquet(str(tmp_path / "model")).isEmpty()


def test_income_forecast_does_not_leak_future_data(spark, sample_books):
    cutoff = date(2024, 1, 1)
    payments_df = forecast.aggregate_daily_payments(
        read_table(spark, sample_books, "fund_transactions")
    )
    perturbed_df = payments_df.withColumn(
        "amount", when(col("ex_date") < cutoff, col("amount")).otherwise(Decimal(7))
    )
    original_forecast, perturbed_forecast = (
        collect_rows(
            forecast.forecast_income(
                df, forecast.fit_income_model(df, cutoff), cutoff
            ).drop("actual")
        )
        for df in (payments_df, perturbed_df)
    )
    assert_same_rows(original_forecast, perturbed_forecast)


def test_failure_risk_ranks_failed_runs_higher(spark, large_books, tmp_path):
    scored_df = monitoring.run_failure_risk(spark, large_books, output=str(tmp_path))
    failed, succeeded = (
        np.array(collect_rows(scored_df.filter(col("failed") == flag), "risk"))
        for flag in (True, False)
    )
    auc = np.mean((failed > succeeded.T) + (failed == succeeded.T) / 2)
    assert auc >= 0.7
    assert float(read_csv_records(tmp_path / "accuracy.csv")[0][0]) == pytest.approx(
        auc
    )

    features_df = risk.build_risk_features(
        read_table(spark, large_books, "run_log")
    ).filter("update_timestamp >= '2024-06-01'")
    rescored_df = risk.score_runs(
        features_df, PipelineModel.load(str(tmp_path / "model"))
    )
    assert_same_rows(rescored_df.collect(), scored_df.collect())


def test_failure_risk_scores_every_finished_run_after_cutoff(spark, awkward_books):
    scored_df = monitoring.run_failure_risk(spark, awkward_books)
    expected_sql = """
        SELECT run_id, process_id, logger, return_status = 'FAILURE' AS failed FROM run_log
        WHERE return_status IN ('SUCCESS', 'FAILURE') AND update_timestamp >= '2024-06-01'
    """
    assert_matches_sql(scored_df.drop("risk"), awkward_books, expected_sql)
    assert all(0 <= row.risk <= 1 for row in scored_df.collect())


def test_risk_features_ignore_concurrent_and_future_outcomes(spark):
    def collect_features(*statuses):
        start = datetime(2024, 1, 1)
        times = [
            start,
            start + timedelta(hours=1),
            start + timedelta(hours=1),
            start + timedelta(hours=2),
        ]
        runs = [
            (n, "job", "load", "file", status, status, times[n])
            for n, status in enumerate(statuses)
        ]
        return collect_rows(
            risk.build_risk_features(create_df(spark, "run_log", runs)).drop("failed")
        )

    one_failure = collect_features("FAILURE", "SUCCESS", "SUCCESS", "SUCCESS")
    all_failures = collect_features(*["FAILURE"] * 4)
    assert one_failure[:3] == all_failures[:3]
    assert one_failure[3] != all_failures[3]


@pytest.mark.parametrize(
    "report",
    [
        funds.fund_peer_clusters,
        funds.approx_frequent_keys,
        ledger.income_forecast,
        monitoring.run_failure_risk,
    ],
)
def test_empty_input_produces_empty_report(spark, empty_books, report):
    assert report(spark, empty_books).isEmpty()


def compute_peer_groups(spark, sectors_by_fund):
    shares = [
        (fund, sector, 1 / len(sectors))
        for fund, sectors in sectors_by_fund.items()
        for sector in sectors
    ]
    shares_df = create_df(
        spark, "total_fund_code string, sector string, share double", shares
    )
    return dict(collect_rows(peers.assign_peer_groups(shares_df)))


def test_funds_differing_only_in_rare_sectors_get_separate_clusters(spark):
    common = [f"common {number}" for number in range(600)]
    groups = compute_peer_groups(
        spark,
        {"A": common, "B": common}
        | {f"R{number}": [f"rare {number}"] for number in range(6)},
    )
    assert groups["A"] == groups["B"] and len(set(groups.values())) == 7


def test_cluster_count_does_not_exceed_distinct_sector_allocations(spark):
    groups = compute_peer_groups(
        spark,
        {
            f"F{fund}": [f"s{fund % 2} {number}" for number in range(65)]
            for fund in range(20)
        },
    )
    assert (
        sorted(groups.values()) == [0] * 10 + [1] * 10 and groups["F0"] != groups["F1"]
    )


def test_income_forecast_includes_all_weekly_payments(spark):
    cutoff = date(2024, 1, 1)
    weekly_payments = [
        ("F", 1, cutoff + timedelta(weeks=week), Decimal(100))
        for week in range(-110, 26)
    ]
    payments_df = create_df(
        spark,
        "fund_code string, iv_id bigint, ex_date date, amount decimal(28,2)",
        weekly_payments,
    )
    [row] = forecast.forecast_income(
        payments_df, forecast.fit_income_model(payments_df, cutoff), cutoff
    ).collect()
    assert row.actual == 2600 and row.forecast == pytest.approx(2600, abs=50)


def test_risk_model_trains_and_scores_at_same_feature_precision(spark):
    # The classes differ only in the second decimal place of one feature.
    features_df = spark.range(400).selectExpr(
        "id AS run_id",
        "id % 2 = 0 AS failed",
        "IF(failed, 0.04D, -0.04D) AS failure_log_odds",
        *(f"0D AS {name}" for name in ("last_failed", "log_odds_after_failure")),
        *(f"'same' AS {name}" for name in ("process_id", *risk.CATEGORICAL_FEATURES)),
    )
    scored_df = risk.score_runs(features_df, risk.fit_risk_model(features_df))
    assert collect_rows(
        scored_df.selectExpr("failed", "risk > 0.9", "risk < 0.1").distinct()
    ) == [
        (False, False, True),
        (True, True, False),
    ]
