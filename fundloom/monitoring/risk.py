"""Logistic regression model that predicts run failures from each job's run history."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from fundloom.monitoring.runs import STAGE_KEY, get_finished_runs
from fundloom.operators.columns import union_by_name
from fundloom.operators.joins import join_null_safe
from fundloom.operators.ordering import RunningAggregate, running

# Failure rates are smoothed with a prior of one failure in this many runs, which also covers jobs with no history.
PRIOR_RUN_COUNT = 10
HISTORY_FEATURES = {
    "last_failed": "zeroifnull(previous.failed_share)",
    "failure_log_odds": f"ln((zeroifnull(earlier_failures) + 1) / (zeroifnull(earlier_successes) + {PRIOR_RUN_COUNT - 1}))",
    "log_odds_after_failure": "last_failed * failure_log_odds",
}
CATEGORICAL_FEATURES = ["logger", "trigger_type", "time_of_day", "weekday"]


def build_risk_features(run_log: DataFrame) -> DataFrame:
    """Build point-in-time features for each finished run, using only outcomes with a strictly earlier timestamp."""
    runs = get_finished_runs(run_log)
    keys = [*STAGE_KEY, "update_timestamp"]
    run_counts = runs.groupBy(keys).agg(
        count_if("failed").alias("failures"), count("*").alias("runs")
    )
    aggregates = {
        "earlier_failures": RunningAggregate(F.sum, col("failures")),
        "earlier_successes": RunningAggregate(F.sum, expr("runs - failures")),
        "previous": RunningAggregate(
            F.max, expr("struct(update_timestamp, failures / runs AS failed_share)")
        ),
    }
    history = running(
        run_counts, STAGE_KEY, ["update_timestamp"], aggregates, inclusive=False
    )
    return join_null_safe(runs, history, keys).selectExpr(
        "run_id",
        *keys,
        "trigger_type",
        "failed",
        "string(hour(update_timestamp) div 6) AS time_of_day",
        "string(weekday(update_timestamp)) AS weekday",
        *(f"{expression} AS {name}" for name, expression in HISTORY_FEATURES.items()),
    )


def fit_risk_model(features: DataFrame) -> PipelineModel:
    """Fit the model on all labeled runs, using the same features as for scoring."""
    # Add one neutral row per class so that the fit is defined when the log is empty or contains only one class.
    neutral_rows = features.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS failed"
    )
    training_df = union_by_name([features, neutral_rows]).fillna(
        0.0, list(HISTORY_FEATURES)
    )
    stages = [
        FeatureHasher(
            inputCols=CATEGORICAL_FEATURES, outputCol="categories", numFeatures=256
        ),
        VectorAssembler(
            inputCols=[*HISTORY_FEATURES, "categories"], outputCol="features"
        ),
        LogisticRegression(family="binomial", regParam=0.005, maxIter=25, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        training_df.withColumn("label", col("failed").cast("double"))
    )


def score_runs(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each run's predicted failure probability as `risk`."""
    risk = vector_to_array(col("probability"))[1]
    return model.transform(features).select(
        "run_id", *STAGE_KEY, "failed", risk.alias("risk")
    )


def ordered_pair_share(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC: the fraction of (failed, successful) run pairs in which the failed run has the higher risk.

    Ties count as half. A cumulative count of successes by risk gives the exact result without a cross join.
    """
    counts_by_risk = scored.groupBy("risk").agg(
        count_if("failed").alias("failures"),
        count_if(~col("failed")).cast("double").alias("successes"),
    )
    cumulative = running(
        counts_by_risk,
        [],
        ["risk"],
        {"successes_so_far": RunningAggregate(F.sum, col("successes"))},
    )
    u_statistic = "sum(failures * (successes_so_far - successes / 2))"
    return cumulative.selectExpr(
        f"try_divide({u_statistic}, sum(failures) * sum(successes)) AS ordered_pair_share"
    )
