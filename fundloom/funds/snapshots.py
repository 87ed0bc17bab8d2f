"""Selection of a fund's position snapshots, which are versioned by date, time and an official flag."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct, when

from fundloom.books import CODES, BusinessCodes
from fundloom.operators.groups import get_latest_rows
from fundloom.session import materialize

FUND = "total_fund_code"
FUND_DAY = [FUND, "position_date"]
SNAPSHOT_KEY = [*FUND_DAY, "position_time", "official_yn"]
# Maximum number of snapshot keys to broadcast, at about 50 bytes each.
BROADCAST_KEYS = 200_000


def get_valuation_snapshots(
    positions: DataFrame, codes: BusinessCodes = CODES
) -> DataFrame:
    """Return the key of each fund's last snapshot for every day on which it has a lot with a non-cash issuer.

    The non-cash lot may be in any snapshot of the day: time and flag are the maximum over all the day's rows. The
    official flag therefore only breaks ties on time. If a day has no non-null time, its flag is null too.
    """
    has_security = bool_or(~col("issuer").contains(codes.cash_marker)).alias(
        "has_security"
    )
    official_flag = when(col("position_time").isNotNull(), col("official_yn")).alias(
        "official_yn"
    )
    return (
        # Pre-aggregate lots to snapshots with a hash aggregate; a max over a struct would sort all the lots.
        positions.groupBy(SNAPSHOT_KEY)
        .agg(has_security)
        .repartition(FUND)
        .groupBy(FUND_DAY)
        .agg(
            bool_or("has_security").alias("has_security"),
            F.max(struct("position_time", official_flag)).alias("last"),
        )
        .filter("has_security")
        .select(*FUND_DAY, "last.*")
    )


def get_latest_snapshots(
    positions: DataFrame, codes: BusinessCodes = CODES
) -> DataFrame:
    """Return the snapshot key of each fund's latest valuation day, on which its extracts are based."""
    return get_latest_rows(
        get_valuation_snapshots(positions, codes), [FUND], ["position_date"]
    )


def get_closing_snapshots(positions: DataFrame) -> DataFrame:
    """Return the key of each fund's last snapshot per day, including cash-only ones and ignoring keys with nulls."""
    snapshot_keys = positions.select(SNAPSHOT_KEY).dropna().distinct()
    return get_latest_rows(snapshot_keys, FUND_DAY, ["position_time", "official_yn"])


def get_snapshot_rows(positions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Filter `positions` to the rows of the given `snapshots`, which should already be materialized.

    Only the snapshots' dates are scanned. A few stale funds would still pull in every row of their old dates, so the
    dates with the fewest keys use a broadcast join, and only rows of the remaining dates can be shuffled.
    """
    # Safe to collect: at most one row per calendar day.
    date_counts = sorted(
        (count, day)
        for day, count in snapshots.groupBy("position_date").count().dropna().collect()
    )
    num_broadcast_dates = sum(
        running_total <= BROADCAST_KEYS
        for running_total in accumulate(count for count, _ in date_counts)
    )

    def semi_join_snapshots(
        selected_date_counts: list[tuple], *, broadcast: bool
    ) -> DataFrame:
        date_filter = col("position_date").isin(
            [day for _, day in selected_date_counts]
        )
        snapshot_keys = snapshots.filter(date_filter)
        return positions.filter(date_filter).join(
            F.broadcast(snapshot_keys) if broadcast else snapshot_keys,
            SNAPSHOT_KEY,
            "left_semi",
        )

    rows = semi_join_snapshots(date_counts[:num_broadcast_dates], broadcast=True)
    return (
        rows.union(
            semi_join_snapshots(date_counts[num_broadcast_dates:], broadcast=False)
        )
        if date_counts[num_broadcast_dates:]
        else rows
    )


def get_closing_rows(positions: DataFrame) -> DataFrame:
    return get_snapshot_rows(positions, materialize(get_closing_snapshots(positions)))
