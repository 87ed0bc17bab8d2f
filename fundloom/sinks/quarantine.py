"""Read and write reports of an input's validation failures, for review by the feed's owners."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fundloom.operators.validation import explode_violations
from fundloom.sinks.delimited import publish_delimited, read_delimited


def write_violations(flagged_df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Write one CSV record per failed check, with the row's `columns`, `column_pos` and `reason`."""
    publish_delimited(
        explode_violations(flagged_df), path, columns=[*columns, "column_pos", "reason"]
    )


def read_violations(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a violation report. `schema` describes the `columns` that were passed to `write_violations`."""
    return read_delimited(
        spark,
        path,
        StructType(list(schema)).add("column_pos", "integer").add("reason", "string"),
    )
