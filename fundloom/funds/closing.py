"""Incremental loading of closing positions and reconciliation against custodian statements."""

import uuid
from collections.abc import Collection, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from fundloom import storage
from fundloom.books import AMOUNT_TYPE
from fundloom.funds.snapshots import (
    FUND,
    FUND_DAY,
    get_closing_rows,
    get_closing_snapshots,
    get_snapshot_rows,
)
from fundloom.operators.columns import union_by_name
from fundloom.operators.joins import join_on_keys
from fundloom.session import materialize
from fundloom.sinks.tables import (
    PartitionedTable,
    StoredTable,
    is_committed,
    list_commits,
)

RECONCILIATION_KEY = ["fund_code", "position_date", "isin"]
MATCH = "MATCH"
IS_COMPLETE = "position_time IS NOT NULL AND official_yn IS NOT NULL"
CHECKSUM_TYPE = "decimal(30,0)"
# Per-date watermark: the latest merged `loaded_at` and the sum of the hashes of all rows up to it.
WATERMARK_SCHEMA = f"position_date date, until timestamp_ntz, checksum {CHECKSUM_TYPE}"


class ArrivalSummary(NamedTuple):
    """Precomputed inputs shared by successive loads: totals by date and load, and the incomplete rows to reject."""

    totals: DataFrame
    incomplete: DataFrame


def summarize_arrivals(
    target: PartitionedTable,
    positions: DataFrame,
    cutoffs: Sequence[datetime | None],
    watermark_dir: str,
) -> ArrivalSummary:
    """Pre-aggregate positions for successive `merge_new_positions` calls, one per cutoff in the given order.

    A date's rows that are already merged, or that belong to the same load, fall on the same side of the watermark in
    every call. Each such group can therefore be reduced to one aggregate row with its latest `loaded_at`.
    """
    spark = positions.sparkSession
    load_no = coalesce(
        *(
            when(_is_before_cutoff(cutoff), number)
            for number, cutoff in enumerate(cutoffs, 1)
        )
    )
    row_hash = xxhash64(*target.definition(spark).names).cast("decimal(20,0)")
    totals = (
        positions.join(
            _read_watermarks(spark, target, watermark_dir), "position_date", "left"
        )
        .groupBy(
            "position_date",
            when(_is_within_watermark(), 0).otherwise(load_no).alias("load_no"),
        )
        .agg(
            F.max("loaded_at").alias("loaded_at"),
            F.sum(row_hash).alias("hashes"),
            bool_or(expr(IS_COMPLETE)).alias("has_complete"),
        )
    )
    return ArrivalSummary(
        materialize(totals),
        materialize(positions.filter(f"NOT ({IS_COMPLETE})"), bulk=True),
    )


def merge_new_positions(
    target: PartitionedTable,
    rejects: StoredTable,
    positions: DataFrame,
    cutoff: datetime | None,
    watermark_dir: str,
    arrivals: ArrivalSummary | None = None,
) -> None:
    """Incrementally merge the unprocessed positions that arrived before `cutoff`, or all of them if it is None.

    Watermarks are written to `watermark_dir` under the load's commit label, so they take effect atomically with the
    load. A date is rebuilt if its previously processed rows have changed, for example after a backdated arrival.
    Successive calls on the same positions can reuse the `arrivals` summary computed for their cutoffs.
    """
    spark = positions.sparkSession
    is_processed = _is_within_watermark()
    arrivals = arrivals or summarize_arrivals(
        target, positions, [cutoff], watermark_dir
    )
    watermarks = _read_watermarks(spark, target, watermark_dir)

    def filter_in_scope(df: DataFrame) -> DataFrame:
        return df.join(watermarks, "position_date", "left").filter(
            is_processed | _is_before_cutoff(cutoff)
        )

    processed_checksum = F.sum(when(is_processed, col("hashes")))
    totals = (
        filter_in_scope(arrivals.totals)
        .groupBy("position_date")
        .agg(
            F.max("loaded_at").alias("until"),
            F.sum("hashes").cast(CHECKSUM_TYPE).alias("checksum"),
            bool_or(~is_processed).alias("grown"),
            bool_or(~is_processed & col("has_complete")).alias("has_accepted"),
            coalesce(
                processed_checksum != F.max(watermarks["checksum"]), lit(True)
            ).alias("restated"),
        )
    )
    label = f"load-{uuid.uuid4().hex}"
    storage.publish_once(spark, f"{watermark_dir}/{label}", totals.write.parquet)
    changed = (
        spark.read.schema(totals.schema)
        .parquet(f"{watermark_dir}/{label}")
        .filter("grown OR restated")
        .collect()
    )
    if changed:
        # An interrupted or restated load may already have written its rejects, so append only the new ones. Once they
        # are committed under this label, the merge skips scanning the batch for rejects.
        rejects.append(
            filter_in_scope(arrivals.incomplete)
            .select(positions.columns)
            .exceptAll(rejects.read(spark)),
            label,
        )
        date_col = col("position_date")
        restated_dates = [row.position_date for row in changed if row.restated]
        dates = [
            row.position_date for row in changed if row.has_accepted or row.restated
        ]
        batch = (
            filter_in_scope(positions)
            .filter(
                date_col.isin(dates) & (~is_processed | date_col.isin(restated_dates))
            )
            .filter(IS_COMPLETE)
        )
        merge_closing_positions(
            target,
            rejects,
            batch.select(positions.columns),
            label,
            restated_dates,
            dates,
        )


def merge_closing_positions(
    target: PartitionedTable,
    rejects: StoredTable,
    batch: DataFrame,
    label: str,
    restated_dates: Collection[date] = (),
    dates: Collection[date] | None = None,
) -> None:
    """Upsert a batch into a date-partitioned table that holds the highest-ranked snapshot per fund and day.

    Rows from a higher-ranked snapshot replace the existing rows, rows from the same snapshot are appended, and rows
    from a lower-ranked one are ignored. Partitions in `restated_dates` are fully overwritten by the batch. Rows with a
    null time or official flag go to `rejects`. Only the partitions in the batch are read and written, and the merge is
    idempotent per `label`. Pass the `dates` of the accepted rows, if known, to avoid an extra scan of the batch.
    """
    spark = batch.sparkSession
    if is_committed(spark, target.path, label):
        return
    rejects.append(batch.filter(f"NOT ({IS_COMPLETE})"), label)
    accepted = batch.filter(IS_COMPLETE).select(target.definition(spark).names)
    if dates is None:
        dates = [
            row.position_date
            for row in accepted.select("position_date").distinct().collect()
        ]
    existing = target.read(spark).filter(
        col("position_date").isin(sorted(set(dates).difference(restated_dates)))
    )
    target.replace_partitions(get_closing_rows(existing.unionByName(accepted)), label)


def reconcile_custody(
    statements: DataFrame, positions: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Reconcile custodian lots (`fund_code`, `position_date`, `isin`, `quantity`) with the funds' closing positions.

    Only fund days with a statement are compared. Book lots are keyed by the smallest ISIN of their instrument.
    `status` is 'MATCH', 'DIFFERENT', 'CUSTODY_ONLY' or 'BOOK_ONLY'.
    """
    custody = materialize(
        statements.groupBy(RECONCILIATION_KEY).agg(
            F.sum("quantity").alias("custody_quantity")
        )
    )
    statement_days = custody.select(
        col("fund_code").alias(FUND), "position_date"
    ).distinct()
    snapshots = materialize(
        get_closing_snapshots(positions).join(statement_days, FUND_DAY, "left_semi")
    )
    isins = (
        lookups.dropna(subset="isin").groupBy("iv_id").agg(F.min("isin").alias("isin"))
    )
    book = join_on_keys(
        get_snapshot_rows(positions, snapshots), isins, ["iv_id"]
    ).select(
        col(FUND).alias("fund_code"),
        "position_date",
        "isin",
        zeroifnull("mid_position").alias("book_quantity"),
    )
    custody_qty = col("custody_quantity")
    book_qty = col("book_quantity")
    status = (
        when(book_qty.isNull(), "CUSTODY_ONLY")
        .when(custody_qty.isNull(), "BOOK_ONLY")
        .when(custody_qty == book_qty, MATCH)
    )
    return (
        union_by_name([custody, book])
        .groupBy(RECONCILIATION_KEY)
        .agg(
            *(
                F.sum(name).cast(AMOUNT_TYPE).alias(name)
                for name in ("custody_quantity", "book_quantity")
            )
        )
        .withColumn("status", status.otherwise("DIFFERENT"))
    )


def _read_watermarks(
    spark: SparkSession, target: PartitionedTable, watermark_dir: str
) -> DataFrame:
    watermark_paths = [
        f"{watermark_dir}/{commit.label}"
        for commit in list_commits(spark, target.path)[-1:]
    ]
    # Safe to broadcast: there is at most one watermark row per calendar day.
    return broadcast(spark.read.schema(WATERMARK_SCHEMA).parquet(*watermark_paths))


def _is_within_watermark() -> Column:
    return (col("loaded_at") <= col("until")).eqNullSafe(True)


def _is_before_cutoff(cutoff: datetime | None) -> Column:
    return (
        col("loaded_at") < lit(cutoff.isoformat()).cast("timestamp_ntz")
        if cutoff
        else lit(True)
    )
