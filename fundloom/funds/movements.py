"""Changes in a fund's holdings between consecutive closing snapshots."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expm1,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    log1p,
    when,
    zeroifnull,
)

from fundloom.books import AMOUNT_TYPE
from fundloom.functions.numbers import safe_divide, divide_and_round
from fundloom.funds.holdings import market_value
from fundloom.funds.snapshots import FUND, FUND_DAY, SNAPSHOT_KEY, get_closing_snapshots
from fundloom.operators.joins import join_null_safe
from fundloom.session import materialize

# Approximate number of lots whose aggregation state a single task holds in memory.
LOTS_PER_TASK = 250_000


def aggregate_with_previous_day(
    positions: DataFrame, amounts: Mapping[str, Column]
) -> DataFrame:
    """Sum `amounts` per fund, day and instrument, with the sums for the fund's `previous_date` as `previous_<name>`.

    Each lot is emitted twice: for its own day and for the fund's next day. A single aggregation then aligns the two
    days, including instruments present on only one of them. Null sums default to 0.

    Most holdings are a single lot, so the aggregation state takes more memory than the input. The lots are therefore
    first repartitioned by fund and instrument, with a partition count that scales with the row count.
    """
    lots = positions.filter(col("iv_id").isNotNull())
    num_partitions = max(
        math.ceil(lots.count() / LOTS_PER_TASK),
        positions.sparkSession.sparkContext.defaultParallelism,
    )
    fund_window = Window.partitionBy(FUND).orderBy("position_date")
    calendar = get_closing_snapshots(lots).withColumns(
        {
            "day_before": lag("position_date").over(fund_window),
            "day_after": lead("position_date").over(fund_window),
        }
    )
    stack_expr = """
        stack(2, position_date, day_before, '', day_after, position_date, 'previous_')
        AS (position_date, previous_date, side)
    """
    agg_exprs = [
        zeroifnull(F.sum(when(col("side") == prefix, col(name))))
        .cast(AMOUNT_TYPE)
        .alias(prefix + name)
        for name in amounts
        for prefix in ("previous_", "")
    ]
    return (
        lots.join(materialize(calendar), SNAPSHOT_KEY)
        .withColumns(amounts)
        .repartition(num_partitions, FUND, "iv_id")
        .selectExpr(FUND, "iv_id", *amounts, stack_expr)
        .dropna(subset=["position_date", "previous_date"])
        .groupBy(*FUND_DAY, "iv_id", "previous_date")
        .agg(*agg_exprs)
    )


def compute_quantity_changes(positions: DataFrame) -> DataFrame:
    """Return the positions that each fund opened, closed, increased or decreased between snapshots."""
    previous_quantity = col("previous_quantity")
    quantity = col("quantity")
    change_type = (
        when(previous_quantity == 0, "OPEN")
        .when(quantity == 0, "CLOSE")
        .when(quantity > previous_quantity, "INCREASE")
    )
    quantities = aggregate_with_previous_day(
        positions, {"quantity": col("mid_position")}
    )
    return quantities.filter(previous_quantity != quantity).withColumn(
        "change_type", change_type.otherwise("DECREASE")
    )


def compute_performance_attribution(positions: DataFrame) -> DataFrame:
    """Split each change in the value of a fund's instruments into a `price_effect` and a `trading_effect`.

    An instrument's price is derived from its lots that have both a value (possibly zero) and a quantity. The price
    effect is the gain on the priced opening lots, for instruments priced on both days. The trading effect is the change
    in quantity at the closing price, falling back to the opening price. The residual, caused by lots becoming priced or
    unpriced, is the `unpriced_effect`. `period_return` is the price effect divided by the opening value of its lots.
    `cumulative_return` compounds the non-null returns, and `drawdown` is the decline from its running peak. After a
    total loss, both stay at -100%.
    """
    quantity = col("mid_position")
    value = market_value()
    priced_amounts = {
        "units": when(value.isNotNull(), quantity),
        "worth": when(quantity.isNotNull(), value),
    }
    holdings = aggregate_with_previous_day(
        positions, {"quantity": quantity, "value": value, **priced_amounts}
    )

    def mark_to_market(quantity_col: str) -> Column:
        prices = [
            (col(f"{prefix}worth"), col(f"{prefix}units"))
            for prefix in ("", "previous_")
        ]
        return coalesce(
            *(
                divide_and_round(col(quantity_col) * priced_value, units, 2)
                for priced_value, units in prices
            ),
            lit(0),
        )

    is_priced_both_days = expr("0 NOT IN (previous_units, units)")
    price_gain = when(
        is_priced_both_days, mark_to_market("previous_units") - col("previous_worth")
    ).otherwise(0)
    periods = holdings.groupBy(*FUND_DAY, "previous_date").agg(
        F.sum("previous_value").cast(AMOUNT_TYPE).alias("opening_value"),
        F.sum("value").cast(AMOUNT_TYPE).alias("closing_value"),
        F.sum(price_gain).cast(AMOUNT_TYPE).alias("price_effect"),
        F.sum(mark_to_market("quantity") - mark_to_market("previous_quantity"))
        .cast(AMOUNT_TYPE)
        .alias("trading_effect"),
        F.sum(when(is_priced_both_days, col("previous_worth"))).alias("invested"),
    )
    fund_window = Window.partitionBy(FUND).orderBy("position_date")
    has_total_loss = bool_or(col("period_return") <= -1).over(fund_window)
    cumulative_log_return = when(has_total_loss, -math.inf).otherwise(
        F.sum(zeroifnull(log1p("period_return"))).over(fund_window)
    )
    log_growth = col("log_growth")
    residual = expr("closing_value - opening_value - price_effect - trading_effect")
    return (
        periods.withColumn("unpriced_effect", residual.cast(AMOUNT_TYPE))
        .withColumn(
            "period_return",
            when(
                col("invested") > 0, safe_divide(col("price_effect"), col("invested"))
            ),
        )
        .withColumn("log_growth", cumulative_log_return)
        .withColumn("cumulative_return", expm1(log_growth))
        .withColumn(
            "drawdown",
            expm1(log_growth - greatest(F.max(log_growth).over(fund_window), lit(0))),
        )
        .drop("invested", "log_growth")
    )


def find_unbooked_income(positions: DataFrame, payments: DataFrame) -> DataFrame:
    """Find funds that held an instrument over an `ex_date` but lack the payment that other funds received.

    `payments` has one row per `fund_code`, `iv_id` and `ex_date`. A fund held an instrument over a date if it was long
    at both its last valuation before that date and the next one; `quantity` is the smaller of the two positions.
    """
    income_events = payments.groupBy("iv_id", "ex_date").agg(
        count("*").alias("funds_paid")
    )
    long_holdings = (
        aggregate_with_previous_day(positions, {"quantity": col("mid_position")})
        .withColumn("quantity", least("previous_quantity", "quantity"))
        .filter(col("quantity") > 0)
    )
    entitlements = join_null_safe(
        long_holdings,
        income_events,
        ["iv_id"],
        where=expr("previous_date < ex_date AND ex_date <= position_date"),
    )
    expected_payments = entitlements.select(
        col(FUND).alias("fund_code"), "iv_id", "ex_date", "quantity", "funds_paid"
    )
    return expected_payments.join(
        payments, ["fund_code", "iv_id", "ex_date"], "left_anti"
    )
