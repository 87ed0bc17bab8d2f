"""Tests for the fund extract rules, using small hand-computed datasets, and for the nightly publication."""

import json
from dataclasses import fields, replace
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import concat, desc, lit, raise_error

from fundloom.books import CODES, Books
from fundloom.funds import extracts, holdings, movements, portfolio, publish, queries
from fundloom.funds.closing import merge_new_positions, merge_closing_positions
from fundloom.funds.publish import compute_control_totals, publish_extracts
from fundloom.funds.snapshots import get_latest_snapshots
from fundloom.ledger import views as ledger_views
from fundloom.plans.run_log import RunLog
from fundloom.sinks.tables import PartitionedTable, StoredTable, list_commits
from fundloom.sources.tables import CASH_AMOUNT_COLUMNS, SCHEMAS, table_path
from tests.support import (
    create_df,
    list_visible_names,
    read_part_files,
    collect_rows,
    collect_values,
)

YESTERDAY = date(2024, 6, 30)
TODAY = date(2024, 7, 1)
LOT = {
    "total_fund_code": "F",
    "position_date": TODAY,
    "position_time": "12:00",
    "official_yn": "Y",
    "iv_id": 1,
    "issuer": "ACME",
    "secid": "S1",
    "mid_market_value": Decimal(100),
    "fmc_code_main": "020100000",
    "fmc_code_alternate": "030000000",
}
CASH = {
    "fund_code": "F",
    "position_date": TODAY,
    "position_time": "12:00",
} | dict.fromkeys(CASH_AMOUNT_COLUMNS, Decimal(0))
CASH |= {"traded_capital_cash": Decimal(60), "repos": Decimal(40)}
DIVIDEND = {
    "id": 1,
    "applied_transaction_id": 1,
    "fund_code": "F",
    "iv_id": 1,
    "transaction_type": "DV",
    "tst_code": "OK",
    "transaction_date": YESTERDAY,
    "trade_date": YESTERDAY,
    "unconverted_gross_amount": Decimal(5),
}
TABLES = {
    "positions": [LOT, LOT],
    "cash_components": [CASH],
    "fund_transactions": [DIVIDEND],
    "funds": [
        {
            "code": "F",
            "fg_codes": ["G", "G", "H"],
            "status_code": "ACTIVE",
            "fund_sub_fund_indicator": "F",
        }
    ],
    "investment_vehicles": [
        (1, "ACME", None, "USD", "USA"),
        (2, "NO SECTOR", None, "USD", "USA"),
    ],
    "iv_synonym_lookups": [(1, "0012300", "X1", "R1"), (2, "2", "X2", "R2")],
    "iv_class_members": [(1, "SECTOR", "Oil", YESTERDAY, TODAY)],
    "iv_synonyms": [(1, "TICKER", "OLD", YESTERDAY), (1, "TICKER", "NEW", TODAY)],
}


def make_books(spark, **overrides):
    return Books(
        *(
            create_df(spark, table.name, (TABLES | overrides)[table.name])
            for table in fields(Books)
        )
    )


def extract_positions(books, as_of=TODAY, codes=CODES):
    return extracts.build_position_extract(
        books, get_latest_snapshots(books.positions), as_of, codes
    )


def collect_assets(books):
    assets_df = extracts.assets_under_management(
        books, get_latest_snapshots(books.positions)
    )
    return collect_rows(assets_df, "investment", "cash", "aum")


@pytest.mark.parametrize(
    ("other_lot", "expected"),
    [
        (
            {"position_date": date(2024, 7, 2), "issuer": "FINE CASHMERE"},
            ("12:00", "Y"),
        ),
        ({"position_date": date(2024, 7, 2), "issuer": None}, ("12:00", "Y")),
        ({"official_yn": "N"}, ("12:00", "Y")),
        ({"position_time": "17:00", "official_yn": "N"}, ("17:00", "N")),
        (
            {"position_time": "17:00", "official_yn": None, "issuer": "CASH USD"},
            ("17:00", None),
        ),
        ({"position_time": None, "official_yn": "Z"}, ("12:00", "Y")),
    ],
)
def test_selects_latest_snapshot(spark, other_lot, expected):
    assert collect_rows(
        get_latest_snapshots(create_df(spark, "positions", [LOT, LOT | other_lot]))
    ) == [("F", TODAY, *expected)]


def test_lot_is_excluded_when_eligibility_predicate_is_null(spark):
    accrual = {"price_source": "EXCL", "accrued_interest": Decimal(1)}
    eligible = [
        {"fmc_code_main": "002", "fmc_code_alternate": None},
        accrual | {"mid_position": Decimal(1)},
    ]
    ineligible = [
        {"fmc_code_alternate": None},
        {"fmc_code_main": None},
        {"secid": None},
        accrual,
    ]
    lots = [
        LOT | overrides | {"iv_id": iv_id}
        for iv_id, overrides in enumerate(eligible + ineligible)
    ]
    assert collect_values(
        holdings.filter_eligible_lots(create_df(spark, "positions", lots)), "iv_id"
    ) == [0, 1]


def test_identical_lots_are_deduplicated_in_positions_but_not_in_aum(spark):
    books = make_books(spark, positions=[LOT, LOT, LOT | {"iv_id": 2}])
    assert extract_positions(books).select(
        "stock_name", "sedol", "ticker", "portfolio_weight"
    ).collect() == [
        ("ACME ", "12300", "NEW", 50),
        ("Cash(Investable)", "Cash", "Cash", 30),
        ("Cash(Uninvestable)", "Cash", "Cash", 20),
    ]
    assert collect_assets(books) == [(200, 100, 300)]


def test_null_cash_component_propagates_to_totals(spark):
    books = make_books(spark, cash_components=[CASH | {"repos": None}])
    assert collect_values(extract_positions(books), "portfolio_weight") == [
        None,
        Decimal("37.5"),
        Decimal("62.5"),
    ]
    assert collect_assets(books) == [(200, None, None)]


def test_aum_requires_exactly_one_distinct_cash_balance(spark):
    assert collect_assets(make_books(spark, cash_components=[CASH, CASH])) == [
        (200, 100, 300)
    ]
    assert collect_assets(make_books(spark, cash_components=[])) == []
    conflicting_books = make_books(
        spark, cash_components=[CASH, CASH | {"repos": Decimal(1)}]
    )
    assert collect_assets(conflicting_books) == []
    cash_df = extracts.summarize_snapshot_cash(
        conflicting_books, get_latest_snapshots(conflicting_books.positions)
    )
    assert collect_rows(extracts.conflicting_cash(cash_df)) == [("F", TODAY, 2)]


def test_as_of_date_and_codes_are_configurable(spark):
    books = make_books(spark, cash_components=[])
    assert collect_values(extract_positions(books, as_of=YESTERDAY), "ticker") == [
        "NEW",
        "OLD",
    ]
    assert extract_positions(
        books, codes=replace(CODES, sector_scheme="ANOTHER")
    ).isEmpty()
    assert extracts.build_account_extract(
        books.funds, TODAY, replace(CODES, active_status="LIVE")
    ).isEmpty()


def test_voided_version_excludes_entry_only_within_reporting_period(spark):
    voided = DIVIDEND | {"id": 2, "tst_code": "VOID", "trade_date": TODAY}
    books = make_books(spark, fund_transactions=[DIVIDEND, voided])
    assert extracts.build_income_extract(books, TODAY).isEmpty()
    assert collect_values(
        extracts.build_income_extract(books, YESTERDAY), "fg_code"
    ) == ["G", "H"]
    assert collect_values(
        extracts.build_income_extract(books, YESTERDAY, group="H"), "fg_code"
    ) == ["H"]
    assert extracts.build_income_extract(books, YESTERDAY, days=0).isEmpty()


def test_purchase_changes_market_value_but_not_return(spark):
    def make_lot(day, quantity, value):
        return LOT | {
            "position_date": day,
            "mid_position": Decimal(quantity),
            "mid_market_value": Decimal(value),
        }

    lots = [
        make_lot(date(2024, 6, 29), 10, 100),
        make_lot(YESTERDAY, 30, 330),
        make_lot(TODAY, 30, 165),
    ]
    gain_row, loss_row = collect_rows(
        movements.compute_performance_attribution(create_df(spark, "positions", lots))
    )
    assert (gain_row[3:7], loss_row[3:7]) == ((100, 330, 10, 220), (330, 165, -165, 0))
    assert gain_row[7:] + loss_row[7:] == pytest.approx(
        [0, 0.1, 0.1, 0, 0, -0.5, -0.45, -0.5]
    )


def test_unbooked_income_is_flagged_only_for_continuously_held_positions(spark):
    days_by_fund = {
        "paid": [YESTERDAY, TODAY],
        "unpaid": [YESTERDAY, TODAY],
        "newcomer": [TODAY],
    }
    lots = [
        LOT
        | {
            "total_fund_code": fund,
            "position_date": day,
            "mid_position": Decimal(7 if day in held_days else 0),
        }
        for fund, held_days in days_by_fund.items()
        for day in (YESTERDAY, TODAY)
    ]
    payments_df = create_df(
        spark,
        "fund_code string, iv_id bigint, ex_date date",
        [("paid", 1, day) for day in days_by_fund["paid"]],
    )
    assert collect_rows(
        movements.find_unbooked_income(create_df(spark, "positions", lots), payments_df)
    ) == [("unpaid", 1, TODAY, 7, 1)]


@pytest.mark.parametrize(
    ("percentages", "in_breach"),
    [([10, 10, 10, 10, 5], False), ([11], True), ([9, 9, 9, 9, 6], True)],
)
def test_issuer_limits_are_breached_only_when_exceeded(spark, percentages, in_breach):
    lots = [
        ("F", iv_id, value)
        for iv_id, value in enumerate([*percentages, 100 - sum(percentages)])
    ]
    vehicles = [
        {"id": iv_id, "issuer": f"Issuer {iv_id}"} for iv_id in range(len(percentages))
    ]
    result = portfolio.compute_issuer_concentration(
        create_df(
            spark,
            "total_fund_code string, iv_id bigint, market_value decimal(18,2)",
            lots,
        ),
        create_df(spark, "investment_vehicles", vehicles),
    )
    assert collect_rows(result, "largest_issuer", "in_breach") == [
        ("Issuer 0", in_breach)
    ]


def test_single_fund_json_matches_full_aum_report(spark, sample_books, tmp_path):
    [largest_fund] = queries.fund_aum(spark, sample_books).orderBy(desc("aum")).take(1)
    queries.fund_aum_json(
        spark, sample_books, fund=largest_fund.total_fund_code, output=str(tmp_path)
    )
    document = json.loads(
        "".join(read_part_files(tmp_path / "documents")), parse_float=Decimal
    )
    assert list(document) == [
        "accountCode",
        "accountCurrency",
        "investment",
        "cash",
        "aum",
    ]
    assert tuple(document.values()) == tuple(largest_fund)


def test_extracts_are_published_atomically(spark, tmp_path):
    books, location = make_books(spark), str(tmp_path)
    failing_name_expr = raise_error(concat("code", lit(" broke"))).cast("string")
    broken_books = replace(
        books, funds=books.funds.repartition(1).withColumn("name", failing_name_expr)
    )
    with pytest.raises(Exception, match="F broke"):
        publish_extracts(broken_books, TODAY, location)
    assert list_visible_names(tmp_path) == ["run_log"]

    for _ in range(2):
        publish_extracts(books, TODAY, location)
        assert collect_rows(
            compute_control_totals(spark, location, TODAY),
            "extract_name",
            "row_count",
            "total",
        ) == [
            ("fund_accounts", 1, None),
            ("fund_aum", 1, 300),
            ("fund_dividends", 2, 10),
            ("fund_positions", 3, 200),
        ]
    assert collect_values(
        RunLog(f"{location}/run_log").runs(spark), "return_status"
    ) == ["FAILURE", "SUCCESS", "SUCCESS"]


def test_closing_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    target = PartitionedTable(
        str(tmp_path / "closing"), SCHEMAS["positions"], "position_date"
    )
    rejects = StoredTable(str(tmp_path / "rejects"), SCHEMAS["positions"])
    batches = {
        "first": [
            {"iv_id": 1, "position_date": YESTERDAY},
            {"iv_id": 2, "official_yn": "N"},
        ],
        "better": [{"iv_id": 3}, {"iv_id": 4, "official_yn": None}],
        "late": [{"iv_id": 3}, {"iv_id": 5, "position_time": "09:00"}],
    }
    for label in ("first", "better", "better", "late", "late"):
        merge_closing_positions(
            target,
            rejects,
            create_df(spark, "positions", [LOT | lot for lot in batches[label]]),
            label,
        )
    assert (
        collect_values(target.read(spark), "iv_id"),
        collect_values(rejects.read(spark), "iv_id"),
    ) == ([1, 3, 3], [4])
    assert len(list(Path(target.path).glob(f"*/position_date={YESTERDAY}"))) == 1


def append_rows(spark, books, **tables):
    for name, rows in tables.items():
        create_df(spark, name, rows).write.mode("append").parquet(
            table_path(str(books), name)
        )


def test_incremental_merge_matches_full_load_as_source_grows_and_cutoffs_change(
    spark, tmp_path
):
    def make_lot(iv_id, month, **overrides):
        return LOT | {"iv_id": iv_id, "loaded_at": datetime(2024, month, 1)} | overrides

    def run_merge(*months):
        cutoffs = [datetime(2024, month, 15) for month in months]
        merged_df = queries.positions_incremental_merge(
            spark, str(tmp_path), cutoffs, str(tmp_path / "out")
        )
        return collect_values(merged_df, "iv_id")

    append_rows(
        spark,
        tmp_path,
        positions=[make_lot(1, 1), make_lot(2, 3), make_lot(9, 1, official_yn=None)],
    )
    assert run_merge() == run_merge(1, 2) == [1, 2]
    append_rows(
        spark,
        tmp_path,
        positions=[make_lot(3, 5), make_lot(4, 1, position_date=YESTERDAY)],
    )
    assert run_merge(2) == [1, 2, 3, 4]
    append_rows(spark, tmp_path, positions=[make_lot(1, 1)])
    assert run_merge(2) == [1, 1, 2, 3, 4]
    assert collect_values(
        StoredTable(str(tmp_path / "out/rejects"), SCHEMAS["positions"]).read(spark),
        "iv_id",
    ) == [9]


MID_MONTH_TIMESTAMPS = [datetime(2024, 1, 15), datetime(2024, 2, 15)]


def make_lot_for_month(month, iv_id, **overrides):
    return LOT | {"iv_id": iv_id, "loaded_at": datetime(2024, month, 1)} | overrides


def read_merged_and_rejected_ids(spark, books):
    merged_df = queries.positions_incremental_merge(
        spark, str(books), MID_MONTH_TIMESTAMPS, str(books / "out")
    )
    rejects = StoredTable(str(books / "out/rejects"), SCHEMAS["positions"])
    return collect_values(merged_df, "iv_id"), collect_values(
        rejects.read(spark), "iv_id"
    )


def list_partition_dates_by_commit(spark, books):
    commits = list_commits(spark, str(books / "out/positions"))
    return [
        [
            date.fromisoformat(name.partition("=")[2])
            for name in list_visible_names(commit.path)
        ]
        for commit in commits
    ]


def test_incremental_merge_scans_source_at_most_twice_per_run_plus_twice_per_batch(
    spark, tmp_path, monkeypatch
):
    lots_df = create_df(
        spark,
        "positions",
        [
            make_lot_for_month(n, n, official_yn=flag)
            for n in (1, 2, 3)
            for flag in ("Y", None)
        ],
    )
    rows = lots_df.collect()
    scan_count = spark.sparkContext.accumulator(0)

    def scan(_):
        scan_count.add(1)
        return rows

    instrumented_df = spark.createDataFrame(
        spark.sparkContext.parallelize([0], 1).flatMap(scan), lots_df.schema
    )
    monkeypatch.setattr(queries, "read_table", lambda *_: instrumented_df)
    assert read_merged_and_rejected_ids(spark, tmp_path) == ([1, 2, 3], [1, 2, 3])
    assert scan_count.value <= 2 + 2 * 3


def test_incremental_merge_is_idempotent_with_null_keys_and_duplicate_rows(
    spark, tmp_path
):
    lots = [
        *[make_lot_for_month(1, 1), make_lot_for_month(2, 2, position_time=None)] * 2,
        make_lot_for_month(1, 3, loaded_at=None),
        make_lot_for_month(1, 4, loaded_at=None, official_yn=None),
        make_lot_for_month(1, 5, position_date=None),
        make_lot_for_month(2, 6, position_date=None, official_yn=None),
        make_lot_for_month(3, 7, total_fund_code=None),
        make_lot_for_month(3, None),
    ]
    append_rows(spark, tmp_path, positions=lots)
    for _ in range(2):
        assert read_merged_and_rejected_ids(spark, tmp_path) == (
            [None, 1, 1, 3],
            [2, 2, 4, 6],
        )


def test_each_batch_is_committed_and_skips_partitions_with_only_rejects(
    spark, tmp_path
):
    lots = [
        make_lot_for_month(1, 1, position_date=YESTERDAY),
        make_lot_for_month(1, 2, loaded_at=MID_MONTH_TIMESTAMPS[0]),
        make_lot_for_month(2, 3, position_date=YESTERDAY, official_yn=None),
        make_lot_for_month(3, 4, position_time=None),
    ]
    append_rows(spark, tmp_path, positions=lots)
    for _ in range(2):
        assert read_merged_and_rejected_ids(spark, tmp_path) == ([1, 2], [3, 4])
        assert list_partition_dates_by_commit(spark, tmp_path) == [
            [YESTERDAY],
            [TODAY],
            [],
        ]
    rejects = StoredTable(str(tmp_path / "out/rejects"), SCHEMAS["positions"])
    assert [
        collect_values(rejects.read(spark, version), "iv_id") for version in (1, 2)
    ] == [[], [3]]


def test_retry_after_partial_failure_does_not_duplicate_rejects(
    spark, tmp_path, monkeypatch
):
    target = PartitionedTable(
        str(tmp_path / "closing"), SCHEMAS["positions"], "position_date"
    )
    rejects = StoredTable(str(tmp_path / "rejects"), SCHEMAS["positions"])
    lots_df = create_df(
        spark,
        "positions",
        [
            make_lot_for_month(1, 1),
            make_lot_for_month(1, 2, official_yn=None),
            make_lot_for_month(2, 3),
        ],
    )
    with monkeypatch.context() as patched:
        patched.setattr(PartitionedTable, "replace_partitions", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge_new_positions(
                target,
                rejects,
                lots_df,
                MID_MONTH_TIMESTAMPS[0],
                str(tmp_path / "consumed"),
            )
    merge_new_positions(
        target, rejects, lots_df, MID_MONTH_TIMESTAMPS[0], str(tmp_path / "consumed")
    )
    assert (
        collect_values(target.read(spark), "iv_id"),
        collect_values(rejects.read(spark), "iv_id"),
    ) == ([1], [2])


def test_empty_positions_create_no_commits(spark, tmp_path):
    append_rows(spark, tmp_path, positions=[])
    assert read_merged_and_rejected_ids(spark, tmp_path) == ([], [])
    assert list_partition_dates_by_commit(spark, tmp_path) == []


def test_restart_after_new_rows_publishes_extracts_from_consistent_snapshots(
    spark, tmp_path, monkeypatch
):
    books = str(tmp_path / "the books")
    location = str(tmp_path / "out")
    previous_day = {"position_date": YESTERDAY}
    append_rows(
        spark,
        books,
        **TABLES
        | {
            "positions": [LOT | previous_day],
            "cash_components": [CASH, CASH | previous_day],
        },
    )
    with monkeypatch.context() as patched:
        patched.setattr(publish, "assets_under_management", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            queries.fund_extracts_publish(spark, books, TODAY, location)
    append_rows(spark, books, positions=[LOT | {"mid_market_value": Decimal(700)}])
    totals = dict(
        collect_rows(
            queries.fund_extracts_publish(spark, books, TODAY, location),
            "extract_name",
            "total",
        )
    )
    assert totals["fund_positions"] == totals["fund_aum"] == 800


@pytest.mark.parametrize(
    ("days", "expected"),
    [
        (
            [[(1, 10, 500), (2, 5, 500)], [(1, 10, 0), (2, 5, 500)]],
            [(-500, 0, 0, -0.5, -0.5)],
        ),
        (
            [[(1, 10, 500), (1, 10, 500)], [(1, 10, 500), (1, 10, None)]],
            [(0, 0, -500, 0.0, 0.0)],
        ),
        (
            [[(1, 10, 500)], [(1, 10, 0), (2, 1, 50)], [(2, 1, 100)]],
            [(-500, 50, 0, -1, -1), (50, 0, 0, -1, -1)],
        ),
    ],
    ids=["write-off", "unpriced lot", "total loss"],
)
def test_performance_attribution_distinguishes_zero_from_null_value(
    spark, days, expected
):
    lots = [
        LOT
        | {
            "position_date": TODAY + timedelta(days=day),
            "iv_id": iv_id,
            "mid_position": Decimal(quantity),
        }
        | {"mid_market_value": None if value is None else Decimal(value)}
        for day, daily_lots in enumerate(days)
        for iv_id, quantity, value in daily_lots
    ]
    columns = [
        "price_effect",
        "trading_effect",
        "unpriced_effect",
        "cumulative_return",
        "drawdown",
    ]
    assert (
        collect_rows(
            movements.compute_performance_attribution(
                create_df(spark, "positions", lots)
            ),
            *columns,
        )
        == expected
    )


def test_issuer_concentration_includes_funds_without_known_issuer(spark):
    lots_df = create_df(
        spark,
        "total_fund_code string, iv_id bigint, market_value decimal(18,2)",
        [("F", 1, Decimal(5))],
    )
    result = portfolio.compute_issuer_concentration(
        lots_df, create_df(spark, "investment_vehicles")
    )
    assert collect_rows(result) == [("F", 0, None, 0.0, 0.0, False)]


def test_settlements_sum_latest_non_voided_entries_by_currency(spark, tmp_path):
    entries = [
        (1, 1, "OK", "USD", 100),
        (2, 1, "OK", "USD", 110),
        (3, 3, "OK", "USD", 7),
        (4, 3, "VOID", "USD", 7),
    ]
    entries += [(5, 5, "PEND", "USD", -10), (6, 6, "OK", "EUR", 3)]
    columns = [
        "id",
        "applied_transaction_id",
        "tst_code",
        "ccy_code_price",
        "unconverted_gross_amount",
    ]
    versions = [
        DIVIDEND | dict(zip(columns, entry, strict=True), settlement_date=TODAY)
        for entry in entries
    ]
    append_rows(spark, tmp_path, fund_transactions=versions, cash_components=[CASH])
    settlements_df = ledger_views.settlements_with_cash(spark, str(tmp_path))
    assert collect_rows(settlements_df, "ccy_code_price", "settling") == [
        ("EUR", 3),
        ("USD", 100),
    ]


def test_settlement_deadline_depends_on_transaction_type(spark, tmp_path):
    dates = {
        "trade_date": date(2024, 6, 1),
        "ex_date": date(2024, 5, 31),
        "settlement_date": date(2024, 6, 20),
    }
    transactions = [
        {"id": txn_id, "transaction_type": txn_type} | dates
        for txn_id, txn_type in enumerate(["BUY", "DV", "FEE", "x"])
    ]
    append_rows(spark, tmp_path, fund_transactions=transactions)
    assert collect_rows(ledger_views.settlement_deadlines(spark, str(tmp_path))) == [
        (0, date(2024, 6, 3), True),
        (1, date(2024, 7, 15), False),
        (2, date(2024, 7, 1), False),
        (3, None, None),
    ]
