"""Forecast dividend and interest income per fund and instrument for the next half year.

Instruments pay annually, semi-annually or quarterly. The payment day counts of the last two half years identify a
holding's payment frequency and its position in the cycle. For each such pattern, the model uses earlier half years to
learn the next half year's income as a multiple of the typical payment. It uses the median, which minimises the
absolute error and is robust to special dividends.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    median,
    when,
    zeroifnull,
)

from fundloom.books import AMOUNT_TYPE, CODES, BusinessCodes
from fundloom.ledger.entries import GROSS_AMOUNT, get_current_versions, is_income
from fundloom.operators.ordering import compute_lower_median

HOLDING_KEY = ["fund_code", "iv_id"]
FEATURE_COLUMNS = ["days_in_season", "days_since"]
# Weight, in training examples, of the prior that a holding pays as often as in the same half of the previous year.
PRIOR_SAMPLE_SIZE = 2


def aggregate_daily_payments(
    transactions: DataFrame, codes: BusinessCodes = CODES
) -> DataFrame:
    """Sum positive income into `amount` by fund, instrument and `ex_date`, using only current versions."""
    group_keys = [*HOLDING_KEY, "ex_date"]
    payments = get_current_versions(
        transactions,
        [*group_keys, GROSS_AMOUNT],
        is_income(codes) & (col(GROSS_AMOUNT) > 0),
    )
    return (
        payments.dropna().groupBy(group_keys).agg(F.sum(GROSS_AMOUNT).alias("amount"))
    )


def fit_income_model(
    payments: DataFrame, cutoff: date, half_years: int = 2
) -> DataFrame:
    """Fit each pattern's `multiple` on the last `half_years` before `cutoff`, excluding later data to avoid leakage."""
    period_starts = array(
        *(add_months(lit(cutoff), -6 * lag) for lag in range(1, half_years + 1))
    )
    training_df = _build_holding_features(
        payments.filter(col("ex_date") < cutoff), explode(period_starts)
    ).dropna(subset="typical")
    labelled_df = training_df.withColumn(
        "multiple", col("actual").cast("double") / col("typical")
    )
    sample_size = col("group_rows")
    smoothed_multiple = (
        sample_size * col("median") + PRIOR_SAMPLE_SIZE * col("days_in_season")
    ) / (sample_size + PRIOR_SAMPLE_SIZE)
    medians = compute_lower_median(labelled_df, FEATURE_COLUMNS, "multiple")
    return medians.select(
        *FEATURE_COLUMNS,
        smoothed_multiple.alias("multiple"),
        sample_size.alias("examples")
    )


def forecast_income(payments: DataFrame, model: DataFrame, cutoff: date) -> DataFrame:
    """Return each holding's `forecast` for the half year from `cutoff`, with `last_year` and to-date `actual` income."""
    forecast = zeroifnull(col("typical") * coalesce("multiple", "days_in_season"))
    features_df = _build_holding_features(payments, lit(cutoff)).join(
        model, FEATURE_COLUMNS, "left"
    )
    return features_df.select(
        *HOLDING_KEY, "last_year", "actual", forecast.alias("forecast")
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error, scaled by last year's income, of the model and a baseline of half that income."""
    return forecasts.filter(col("last_year") > 0).selectExpr(
        "count(*) AS holdings",
        "avg(abs(forecast - double(actual)) / double(last_year)) AS model_error",
        "avg(abs(0.5 - double(actual) / double(last_year))) AS baseline_error",
    )


def _build_holding_features(payments: DataFrame, period_start: Column) -> DataFrame:
    """Build features as of `period_start` for holdings with earlier payments, plus the next half year's `actual` income."""

    def in_month_range(start_offset: int, end_offset: int) -> Column:
        ex_date = col("ex_date")
        return (ex_date >= add_months("start", start_offset)) & (
            ex_date < add_months("start", end_offset)
        )

    def sum_amount_if(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("amount")))).cast(AMOUNT_TYPE)

    return (
        payments.withColumn("start", period_start)
        .groupBy(*HOLDING_KEY, "start")
        .agg(
            F.min("ex_date").alias("first_paid"),
            count_if(in_month_range(-12, -6)).alias("days_in_season"),
            count_if(in_month_range(-6, 0)).alias("days_since"),
            # There is one amount per day, so the exact median buffers at most 366 values.
            median(when(in_month_range(-12, 0), col("amount"))).alias("typical"),
            sum_amount_if(in_month_range(-12, 0)).alias("last_year"),
            sum_amount_if(in_month_range(0, 6)).alias("actual"),
        )
        .filter(col("first_paid") < col("start"))
    )
