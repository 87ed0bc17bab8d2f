"""Tables maintained by streaming queries. Late data is never dropped, so none of the queries uses a watermark.

Without a watermark, Spark's state store would grow into a second copy of the table. The queries are therefore
stateless: each micro-batch is aggregated independently and merged with the stored rows.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from fundloom.books import AMOUNT_TYPE
from fundloom.feeds.layouts import ORDER_RECORD_SCHEMA, TRADES
from fundloom.feeds.trades import (
    SEGMENT_SCHEMA,
    combine_segment_summaries,
    merge_adjacent_segments,
    lines_to_segments,
)
from fundloom.funds.holdings import market_value
from fundloom.funds.snapshots import SNAPSHOT_KEY
from fundloom.ledger.entries import VERSION_CHAIN_KEY
from fundloom.operators.groups import get_latest_rows
from fundloom.plans.run_log import FAILURE, PROCESSING
from fundloom.sinks.tables import MergedTable, StoredTable
from fundloom.sources.responses import parse_responses
from fundloom.sources.tables import SCHEMAS
from fundloom.streaming.batches import start_foreach_batch


@dataclass(frozen=True)
class StreamingTable(ABC):
    """Base class for a table at `path` maintained by a streaming query, with its checkpoint in the same folder."""

    path: str

    schema: ClassVar[str]

    def start(
        self, stream_df: DataFrame, *, every: str | None = None
    ) -> StreamingQuery:
        checkpoint_path = f"{self.path}/_checkpoint"
        return start_foreach_batch(
            self.prepare(stream_df), checkpoint_path, self.apply, every=every
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)

    @property
    def table(self) -> MergedTable:
        return MergedTable(StoredTable(self.path, self.schema), self.merge)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream_df

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        """Upsert one micro-batch of the prepared stream."""
        self.table.upsert(batch_df, batch_label)

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Reduce a DataFrame with the table's schema to one row per key."""


class CurrentLedger(StreamingTable):
    """The latest version (highest id) of each ledger entry and its `versions` count, built from transactions."""

    schema = f"""
        {VERSION_CHAIN_KEY} bigint, id bigint, fund_code string, iv_id bigint, transaction_type string, tst_code string,
        transaction_date date, unconverted_gross_amount decimal(18,2), versions bigint
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("versions", lit(1)).select(
            self.table.stored.definition(stream_df.sparkSession).names
        )

    def merge(self, df: DataFrame) -> DataFrame:
        current = max_by(struct(*df.drop("versions").columns), "id").alias("current")
        return (
            df.groupBy(VERSION_CHAIN_KEY)
            .agg(current, F.sum("versions").alias("versions"))
            .select("current.*", "versions")
        )


class CurrentOrders(StreamingTable):
    """The last received record of each order, parsed from JSON responses. Malformed responses go to `quarantine`."""

    schema = """
        order_id string, fund string, state string, quantity bigint, isin string, price double,
        response_id bigint, received_at timestamp_ntz, record_no int
    """

    @property
    def quarantine(self) -> StoredTable:
        return StoredTable(
            f"{self.path}/quarantine", f"{SCHEMAS['api_responses']}, reason string"
        )

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        records_df, malformed_df = parse_responses(batch_df, ORDER_RECORD_SCHEMA)
        self.quarantine.append(malformed_df, batch_label)
        records_df = records_df.dropna(subset="orderId")
        renamed_df = records_df.withColumnsRenamed(
            {"orderId": "order_id", "security.isin": "isin", "execution.price": "price"}
        )
        super().apply(
            renamed_df.select(
                self.table.stored.definition(batch_df.sparkSession).names
            ),
            batch_label,
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return get_latest_rows(
            df, ["order_id"], ["received_at", "response_id", "record_no"]
        )


class TradeTotals(StreamingTable):
    """Each trade file's profit and loss with its high and low, from lines that may arrive in any order."""

    schema = SEGMENT_SCHEMA

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return TRADES.lines(stream_df)

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        super().apply(lines_to_segments(batch_df), batch_label)

    def merge(self, df: DataFrame) -> DataFrame:
        return merge_adjacent_segments(df)

    def read(self, spark: SparkSession) -> DataFrame:
        return combine_segment_summaries(
            super().read(spark).filter(col("trades") > 0)
        ).drop("first_line", "end_line")


class SnapshotTotals(StreamingTable):
    """The control totals of each position snapshot, aggregated from position rows."""

    schema = f"""
        total_fund_code string, position_date date, position_time string, official_yn string,
        row_count bigint, unpriced bigint, market_value {AMOUNT_TYPE}, last_loaded_at timestamp_ntz
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            *SNAPSHOT_KEY,
            lit(1).alias("row_count"),
            market_value().isNull().cast("int").alias("unpriced"),
            market_value().alias("market_value"),
            col("loaded_at").alias("last_loaded_at"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in ("row_count", "unpriced")]
        total_value = F.sum("market_value").cast(AMOUNT_TYPE).alias("market_value")
        return df.groupBy(SNAPSHOT_KEY).agg(
            *sum_exprs, total_value, F.max("last_loaded_at").alias("last_loaded_at")
        )


class HourlyRuns(StreamingTable):
    """Exact counts of runs, failures, unfinished runs and distinct failing jobs per stage and hour, from the run log.

    Distinct counts are not additive, so each hour's failures are keyed by `failing_job`, which is null for other runs.
    """

    schema = """
        logger string, hour_start timestamp_ntz, failing_job string, runs bigint, failures bigint, unfinished bigint
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        hour_start_sql = "timestampadd(HOUR, hour(update_timestamp), CAST(date(update_timestamp) AS timestamp_ntz))"
        status = col("return_status")
        return stream_df.select(
            "logger",
            expr(hour_start_sql).alias("hour_start"),
            when(status == FAILURE, col("process_id")).alias("failing_job"),
            lit(1).alias("runs"),
            status.eqNullSafe(FAILURE).cast("int").alias("failures"),
            status.eqNullSafe(PROCESSING).cast("int").alias("unfinished"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("logger", "hour_start", "failing_job").agg(*self._sums())

    def read(self, spark: SparkSession) -> DataFrame:
        hourly_groups = super().read(spark).groupBy("logger", "hour_start")
        return hourly_groups.agg(
            *self._sums(), count("failing_job").alias("failing_jobs")
        )

    def _sums(self) -> list[Column]:
        return [F.sum(name).alias(name) for name in ("runs", "failures", "unfinished")]
