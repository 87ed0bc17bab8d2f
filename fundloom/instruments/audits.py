"""Detect master data and price errors that cause holdings to be dropped, double-counted or misvalued."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lead, lit, when

from fundloom.books import CODES, Books, BusinessCodes
from fundloom.instruments.master import identifiers, get_sector_periods
from fundloom.operators.columns import union_by_name
from fundloom.operators.components import connected_components, build_edges_by_key
from fundloom.operators.joins import join_null_safe
from fundloom.operators.ordering import compute_lower_median
from fundloom.session import materialize


def find_missing_instruments(books: Books, codes: BusinessCodes = CODES) -> DataFrame:
    """Find instruments referenced by lots or transactions but missing from a master table.

    Returns one row per instrument and master table, with the table name in `missing_from`.
    """
    fact_tables = {
        "position_rows": books.positions,
        "transaction_rows": books.fund_transactions,
    }
    master_tables = {
        "investment_vehicles": books.investment_vehicles.withColumnRenamed(
            "id", "iv_id"
        ),
        "iv_synonym_lookups": books.iv_synonym_lookups,
        "iv_class_members": get_sector_periods(books.iv_class_members, codes),
    }
    tables = fact_tables | master_tables
    # A single aggregation over the union of all five tables avoids three anti-joins.
    references = union_by_name(
        [df.select("iv_id", lit(name).alias("origin")) for name, df in tables.items()]
    )
    return (
        references.filter(col("iv_id").isNotNull())
        .groupBy("iv_id")
        .agg(*(count_if(col("origin") == name).alias(name) for name in tables))
        .filter("position_rows + transaction_rows > 0")
        .unpivot(
            ["iv_id", *fact_tables], list(master_tables), "missing_from", "master_rows"
        )
        .filter("master_rows = 0")
        .select("iv_id", "missing_from", *fact_tables)
    )


def find_period_gaps_and_overlaps(class_members: DataFrame) -> DataFrame:
    """Find date ranges covered by no period ('GAP') or by several ('OVERLAP'), per instrument and scheme.

    Uses a sweep line: each period emits +1 on its start date and -1 on the day after its end date. This avoids
    self-joining the periods or exploding them into days. Each window partition has at most one row per calendar day.
    """
    keys = ["ivcm_iv_id", "ivct_code"]
    window = Window.partitionBy(keys).orderBy("from_date")
    events_expr = "stack(2, ivcm_effective_start_date, 1, date_add(ivcm_effective_end_date, 1), -1) AS (from_date, step)"
    problem_type = when(col("cover") == 0, "GAP").when(col("cover") > 1, "OVERLAP")
    return (
        class_members.filter("ivcm_effective_start_date <= ivcm_effective_end_date")
        .selectExpr(*keys, events_expr)
        .groupBy(*keys, "from_date")
        .agg(F.sum("step").alias("step"))
        .withColumn("cover", F.sum("step").over(window))
        .filter("least(cover, 2) <> least(cover - step, 2)")
        .select(
            *keys,
            problem_type.alias("problem"),
            "from_date",
            (lead("from_date").over(window) - 1).alias("to_date")
        )
        .dropna(subset=["problem", "to_date"])
    )


def find_price_outliers(
    positions: DataFrame, tolerance: Decimal = Decimal("0.2"), min_rows: int = 3
) -> DataFrame:
    """Find fund prices whose relative deviation from the instrument's daily median exceeds `tolerance`.

    Most groups have too narrow a price range to contain an outlier, so the median is computed only for the rest.
    """
    keys = ["iv_id", "position_date"]
    price_col = "mid_price_local"
    priced_lots = positions.filter(col("iv_id").isNotNull() & (col(price_col) > 0))
    may_have_outliers = (
        F.max(price_col) - F.min(price_col) > F.min(price_col) * tolerance
    ) & (count("*") >= min_rows)
    candidate_groups = materialize(
        priced_lots.groupBy(keys)
        .agg(may_have_outliers.alias("spread_out"))
        .filter("spread_out")
    )
    price_counts = materialize(
        join_null_safe(priced_lots, candidate_groups, keys, "left_semi")
        .groupBy(*keys, "total_fund_code", price_col)
        .count()
    )
    is_outlier = F.abs(col(price_col) - col("median")) > col("median") * tolerance
    return join_null_safe(
        price_counts,
        compute_lower_median(price_counts, keys, price_col, col("count")),
        keys,
        where=is_outlier,
    ).selectExpr(
        *keys,
        "total_fund_code",
        price_col,
        "median AS median_price",
        "count AS row_count",
        "group_rows"
    )


def cluster_by_shared_identifiers(lookups: DataFrame) -> DataFrame:
    """Cluster instrument IDs that are transitively linked by shared identifiers. `cluster_id` is the smallest ID."""
    unpivoted = identifiers(lookups).unpivot(
        "iv_id", ["sedol", "isin", "ric_code"], "kind", "identifier"
    )
    node_keys = unpivoted.filter(col("identifier") != "").selectExpr(
        "iv_id AS node", "struct(kind, identifier) AS key"
    )
    components = connected_components(build_edges_by_key(node_keys)).toDF(
        "iv_id", "cluster_id"
    )
    cluster_sizes = components.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    all_instruments = (
        lookups.select("iv_id").distinct().join(components, "iv_id", "left")
    )
    clustered = all_instruments.withColumn(
        "cluster_id", coalesce("cluster_id", "iv_id")
    )
    return join_null_safe(clustered, cluster_sizes, ["cluster_id"], "left").fillna(
        {"cluster_size": 1}
    )
