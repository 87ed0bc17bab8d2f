"""Order lifecycle metrics derived from order service responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from fundloom.feeds.layouts import ORDER_RECORD_SCHEMA
from fundloom.sources.responses import flatten_records

# Terminal states, after which an order is not expected to change.
FINAL_STATES = ("FILLED", "CANCELLED")


def compute_order_lifecycles(responses_df: DataFrame) -> DataFrame:
    """Return when each order was first seen, first traded and first reported in a final state, plus `seconds_open`.

    `reopened` flags orders that were later reported in a non-final state. A latest-state table shows such an order
    as open until the service resends its final state.
    """
    records_df = flatten_records(
        responses_df.select("received_at", "body"), ORDER_RECORD_SCHEMA, separator="_"
    )
    received_at = col("received_at")
    is_final = col("state").isin(*FINAL_STATES)
    return (
        records_df.dropna(subset="orderId")
        .groupBy(col("orderId").alias("order_id"))
        .agg(
            count("*").alias("records"),
            F.min(received_at).alias("first_seen_at"),
            F.min(when(col("execution_price").isNotNull(), received_at)).alias(
                "first_traded_at"
            ),
            F.min(when(is_final, received_at)).alias("finished_at"),
            F.max(when(~is_final, received_at)).alias("last_open_at"),
        )
        .withColumn(
            "seconds_open", expr("(finished_at - first_seen_at) div INTERVAL 1 SECOND")
        )
        .withColumn("reopened", expr("(last_open_at > finished_at) IS TRUE"))
        .drop("last_open_at")
    )
