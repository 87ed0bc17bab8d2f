"""Investable and uninvestable cash balances of funds."""

from pyspark.sql import DataFrame

from fundloom.books import AMOUNT_TYPE
from fundloom.funds.snapshots import FUND, FUND_DAY

# Each balance is a signed sum of cash components. A null component makes its balance null.
INVESTABLE_CASH_EXPR = """
    traded_capital_cash - unsettled_capital_long + management_fees_capital + aim_stic + term_deposits_short + spot_fx
    + closed_forward_fx_short - estimated_distributions + collateral_received + traded_income_cash - unsettled_income
"""
UNINVESTABLE_CASH_EXPR = """
    unsettled_capital_long + traded_margin_cash + debenture_include + total_loans_include + term_deposits_long + repos
    + pending_cash + contra_futures + closed_forward_fx_long + open_forward_fx + unidentified_component
    + accrued_int_securities + accrued_int_cash + collateral_paid + unsettled_income
"""


def compute_cash_balances(cash_components: DataFrame) -> DataFrame:
    """Compute `investable` and `uninvestable` cash per snapshot, dropping duplicates but keeping conflicting rows."""
    return cash_components.selectExpr(
        "fund_code",
        "position_date",
        "position_time",
        f"CAST({INVESTABLE_CASH_EXPR} AS {AMOUNT_TYPE}) AS investable",
        f"CAST({UNINVESTABLE_CASH_EXPR} AS {AMOUNT_TYPE}) AS uninvestable",
    ).distinct()


def get_balances_for_snapshots(
    cash_components: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the snapshots' cash balances, joined on fund, date and time only, as cash has no official flag."""
    snapshot_keys = snapshots.withColumnRenamed(FUND, "fund_code")
    matched = cash_components.join(
        snapshot_keys, ["fund_code", "position_date", "position_time"], "left_semi"
    )
    return (
        compute_cash_balances(matched)
        .withColumnRenamed("fund_code", FUND)
        .select(*FUND_DAY, "investable", "uninvestable")
    )
