"""Nightly job that publishes all four fund extracts as one consistent, dated set of tables."""

import uuid
from dataclasses import fields, replace
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64, zeroifnull

from fundloom import storage
from fundloom.books import CODES, TOTAL_TYPE, Books, BusinessCodes
from fundloom.funds.extracts import (
    build_account_extract,
    assets_under_management,
    build_income_extract,
    build_position_extract,
)
from fundloom.funds.snapshots import FUND, get_latest_snapshots, get_snapshot_rows
from fundloom.operators.columns import union_by_name
from fundloom.plans.run_log import RunLog
from fundloom.session import (
    intermediate_scope,
    batched_file_listing,
    materialize,
    run_concurrently,
)

# Maps each published table to its fund column and the amount column summed for its control total.
CONTROL_COLUMNS = {
    "fund_positions": (FUND, "market_value"),
    "fund_dividends": ("fund_code", "netamount"),
    "fund_aum": (FUND, "aum"),
    "fund_accounts": ("code", None),
}


def publish_extracts(
    books: Books, as_of: date, location: str, codes: BusinessCodes = CODES
) -> None:
    """Publish the extracts atomically to `<location>/as_of=<date>/<table>`, so readers see all four or none.

    The tables are staged in a hidden directory named after a fingerprint of the inputs. A restart with the same inputs
    writes only the missing tables; changed inputs trigger a full rebuild. Republishing a date replaces its tables and
    retains the previous version.
    """
    spark = books.positions.sparkSession
    with RunLog(f"{location}/run_log").run(
        spark, "fund_extracts", "extract"
    ), intermediate_scope(spark):
        staging_dir = (
            f"{location}/_pending-{as_of}-{_compute_input_fingerprint(books, codes)}"
        )
        snapshots = materialize(get_latest_snapshots(books.positions, codes))
        # Materialize the latest lots once: two extracts use them, and they are a small fraction of the history.
        latest_books = replace(
            books,
            positions=materialize(
                get_snapshot_rows(books.positions, snapshots), bulk=True
            ),
        )
        extract_builders = {
            "fund_positions": lambda: build_position_extract(
                latest_books, snapshots, as_of, codes
            ),
            "fund_dividends": lambda: build_income_extract(books, as_of, codes=codes),
            "fund_aum": lambda: assets_under_management(
                latest_books, snapshots, codes
            ).drop("position_date"),
            "fund_accounts": lambda: build_account_extract(books.funds, as_of, codes),
        }

        def write_extract(name: str) -> None:
            storage.publish_once(
                spark,
                f"{staging_dir}/{name}",
                lambda temp_path: extract_builders[name]().write.parquet(temp_path),
            )

        run_concurrently(spark, write_extract, extract_builders)
        storage.replace(spark, staging_dir, f"{location}/as_of={as_of}")


def read_extract(
    spark: SparkSession, location: str, as_of: date, name: str
) -> DataFrame:
    return spark.read.parquet(f"{location}/as_of={as_of}/{name}")


def compute_control_totals(
    spark: SparkSession, location: str, as_of: date
) -> DataFrame:
    """Read back each published table and return its row count, distinct fund count and total amount."""
    control_totals = union_by_name(
        [
            read_extract(spark, location, as_of, name)
            .groupBy(col(fund_col).alias("fund"))
            .agg(
                count("*").alias("row_count"),
                (F.sum(amount_col) if amount_col else lit(None))
                .cast(TOTAL_TYPE)
                .alias("total"),
            )
            .agg(
                lit(name).alias("extract_name"),
                zeroifnull(F.sum("row_count")).alias("row_count"),
                count("fund").alias("fund_count"),
                F.sum("total").alias("total"),
            )
            for name, (fund_col, amount_col) in CONTROL_COLUMNS.items()
        ]
    )
    return control_totals.select(
        "extract_name", lit(as_of).alias("as_of"), "row_count", "fund_count", "total"
    )


def _compute_input_fingerprint(books: Books, codes: BusinessCodes) -> str:
    """Hash the business codes and the path, size and modification time of every input file."""
    spark = books.positions.sparkSession
    tables = [getattr(books, field.name) for field in fields(books)]
    paths = {
        storage.literal_path(unquote(uri))
        for table in tables
        for uri in table.inputFiles()
    }
    if not paths:
        return uuid.uuid4().hex
    with batched_file_listing(spark):
        files = spark.read.format("binaryFile").load(sorted(paths))
    metadata_hash = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files.agg(F.hex(xxhash64(metadata_hash, lit(repr(codes))))).first()[0]
