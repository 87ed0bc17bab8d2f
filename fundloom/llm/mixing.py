"""Curriculum-based data mixing, with source weights that vary over the course of training.

Training progress runs from 0 to 1. The area under a source's weight curve determines its share of the word budget, and
the area up to a given progress is its cumulative demand. Each document is positioned where that demand equals its word
offset within the source, so sorting by position yields the scheduled mix in every interval of training.

Only built-in Spark functions are used. Sources stay in DataFrames, which scales to millions of them, and running totals
are computed in blocks, which handles skew when one source holds most of the corpus.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from fundloom.functions.names import quoted
from fundloom.llm.frames import deduplicate_by_key, self_contained
from fundloom.llm.words import word_count
from fundloom.operators.joins import join_null_safe
from fundloom.operators.ordering import RunningAggregate, running, with_row_index
from fundloom.session import materialize, materialize_keys

# The (progress, weight) points of a piecewise linear curve.
WeightCurve = Sequence[tuple[float, float]]


def build_round_robin_schedule(
    documents: DataFrame, curves: Sequence[WeightCurve]
) -> DataFrame:
    """Build a schedule that assigns `curves` round-robin to the sources, sorted by code point with nulls last."""
    sources = with_row_index(
        documents.select("source").distinct(), "place", [], [asc_nulls_last("source")]
    )
    curve_array = lit(
        [
            [[float(progress), float(weight)] for progress, weight in curve]
            for curve in curves
        ]
    )
    points = sources.select(
        "source",
        explode(curve_array[(col("place") % len(curves)).cast("int")]).alias("point"),
    )
    return points.select(
        "source", col("point")[0].alias("progress"), col("point")[1].alias("weight")
    )


@self_contained
def plan_mix(
    documents: DataFrame,
    schedule: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0
) -> DataFrame:
    """Return each document's word count (`size`), its source's `source_size` and `target`, and training `positions`.

    `schedule` holds a few (`source`, `progress`, `weight`) points per source. Weights are interpolated linearly between
    points and held constant outside them. Points with null or negative values, or with progress outside [0, 1], are
    ignored. Points at the same progress resolve to the maximum weight, and sources without points are not sampled.
    A null source is treated as a regular source.

    Targets sum to `share` times the corpus size. Each is capped at `max_epochs` times its source size, and any excess
    is redistributed to the other sources by weight. Each source is shuffled by `seed` and sampled in whole documents,
    so it deviates from its target by at most half a document. Null or blank texts have size 0 and no positions.
    Rows with a null id are dropped, and duplicate ids resolve to the maximum text. Other columns are ignored, and
    empty input produces empty output.
    """
    documents = deduplicate_by_key(documents, "doc_id", "text").dropna(subset="doc_id")
    doc_sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = join_null_safe(
        sources, _integrate_schedule(schedule), ["source"], "left"
    ).fillna(0.0, "area")
    sources = materialize(_allocate_budget(materialize(sources), share, max_epochs))

    shuffle_order = [xxhash64("doc_id", lit(seed)), col("doc_id")]
    doc_sizes = running(
        doc_sizes,
        ["source"],
        shuffle_order,
        {"reached": RunningAggregate(F.sum, col("size"))},
    )
    midpoint = col("reached") - col("size") / 2
    epoch_offsets = array(
        *(midpoint + epoch * col("source_size") for epoch in range(max_epochs))
    )
    selected_offsets = F.filter(
        epoch_offsets, lambda offset: (col("size") > 0) & (offset < col("target"))
    )
    positions = transform(
        selected_offsets,
        lambda offset: _invert_cumulative_area(offset / col("target") * col("area")),
    )
    return join_null_safe(doc_sizes, sources, ["source"]).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        positions.alias("positions"),
    )


def arrange_in_training_order(
    documents: DataFrame, plan: DataFrame, position: str = "position"
) -> DataFrame:
    """Return one row per document and position in `plan`, range-partitioned and sorted by `position`, then by id.

    All input columns are preserved, except that an existing column with the name given by `position` is replaced.
    """
    documents = deduplicate_by_key(documents, "doc_id", "text").drop(position)
    doc_positions = plan.filter(size("positions") > 0).select(
        "doc_id", col("positions").alias(position)
    )
    return (
        documents.join(materialize_keys(doc_positions), "doc_id")
        .select(*map(quoted, documents.columns), explode(position).alias(position))
        .orderBy(position, "doc_id")
    )


def _integrate_schedule(schedule: DataFrame) -> DataFrame:
    """Return each source's total `area` and linear `segments`, sorted descending by preceding area (`before`)."""
    points = (
        schedule.select(
            "source", col("progress").cast("double"), col("weight").cast("double")
        )
        .filter(
            col("progress").between(0, 1)
            & (col("weight") >= 0)
            & (col("weight") < float("inf"))
        )
        .groupBy("source", "progress")
        .agg(F.max("weight").alias("weight"))
    )
    endpoints = array(min_by("weight", "progress"), max_by("weight", "progress"))
    endpoints = (
        points.groupBy("source")
        .agg(endpoints.alias("ends"))
        .select("source", posexplode("ends"))
    )
    progress_window = Window.partitionBy("source").orderBy("progress")
    progress_delta, weight_delta = (
        lead(name).over(progress_window) - col(name) for name in ("progress", "weight")
    )
    preceding_window = progress_window.rowsBetween(Window.unboundedPreceding, -1)
    segments = (
        points.union(endpoints)
        .distinct()
        .withColumns(
            {
                "slope": weight_delta / progress_delta,
                "area": (col("weight") + weight_delta / 2) * progress_delta,
            }
        )
        .filter(col("area") > 0)
        .withColumn("before", coalesce(F.sum("area").over(preceding_window), lit(0.0)))
    )
    return segments.groupBy("source").agg(
        F.max(col("before") + col("area")).alias("area"),
        sort_array(
            collect_list(struct("before", "progress", "weight", "slope")), asc=False
        ).alias("segments"),
    )


def _allocate_budget(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate the word budget by water-filling: in proportion to each source's `area`, up to its capacity.

    Sources saturate in ascending order of capacity / area. Assuming that only a prefix of them is saturated gives a
    lower bound on the fill level of the rest, so the maximum over all prefixes is the exact level.
    """
    capacity = (col("source_size") * max_epochs).cast("double")
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weighted_sources = sources.filter(col("area") > 0).select(
        "source", "source_size", "area"
    )
    # Decimal sums are independent of row order, which keeps reruns exactly reproducible.
    area = col("area").cast("decimal(28, 14)")
    total_area = weighted_sources.agg(F.sum(area)).first()[0] or 0
    prefix_aggs = {
        "full_size": RunningAggregate(F.sum, col("source_size")),
        "full_area": RunningAggregate(F.sum, area),
    }
    prefix_sums = running(
        weighted_sources,
        [],
        [capacity / col("area"), "source"],
        prefix_aggs,
        inclusive=False,
    ).fillna(0)
    unsaturated_area = (lit(total_area) - col("full_area")).cast("double")
    fill_level = prefix_sums.agg(
        F.max(try_divide(budget - col("full_size") * max_epochs, unsaturated_area))
    ).first()[0]
    return sources.withColumn(
        "target", least(capacity, col("area") * (fill_level or 0.0))
    )


def _invert_cumulative_area(area: Column) -> Column:
    """Return the progress at which the cumulative area under the row's `segments` reaches `area`."""
    segment = F.filter("segments", lambda segment: segment["before"] < area)[0]
    remaining_area = area - segment["before"]
    weight = segment["weight"]
    # Solve weight * x + slope * x^2 / 2 = remaining_area, in a form that is also valid for a zero slope.
    sqrt_discriminant = sqrt(
        greatest(weight * weight + 2 * segment["slope"] * remaining_area, lit(0.0))
    )
    return least(
        segment["progress"] + 2 * remaining_area / (weight + sqrt_discriminant),
        lit(1.0),
    )
