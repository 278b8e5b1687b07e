"""Step cost and failure risk models. Both are fitted by aggregating the run log and stored as tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    to_json,
    when,
)

from tallyhouse.functions.times import SECONDS_PER_DAY
from tallyhouse.operators.skew import skew_safe_join
from tallyhouse.operators.steps import COUNTERS

# Grouping columns and prior weight per level, from coarsest to finest. The weight is the number of runs that
# the parent level's estimate counts for. Programs get less smoothing because they vary more than subjects do.
RISK_LEVELS = {
    "area": (["area"], 20),
    "subject": (["area", "subject"], 50),
    "program": (["program_id"], 8),
}


def fit_step_cost_model(steps: DataFrame) -> DataFrame:
    """Fit step duration as a fixed overhead plus a cost per million rows, by least squares per area and DML type."""
    seconds = col("step_seconds")
    million_rows = col("row_count") / 1e6
    is_valid = (
        ~col("failed")
        & col("dml_kind").isin(*COUNTERS.values())
        & (col("row_count") >= 0)
    )
    row_counts_vary = F.min("row_count") < F.max("row_count")
    return (
        steps.filter(is_valid & seconds.between(0, SECONDS_PER_DAY - 1))
        .groupBy("area", "dml_kind")
        .agg(
            count("*").alias("step_count"),
            when(row_counts_vary, regr_intercept(seconds, million_rows)).alias(
                "overhead_seconds"
            ),
            when(row_counts_vary, regr_slope(seconds, million_rows)).alias(
                "seconds_per_million"
            ),
            when(
                row_counts_vary & (F.min(seconds) < F.max(seconds)),
                regr_r2(seconds, million_rows),
            ).alias("r_squared"),
        )
    )


def _risk_group_key(level: str) -> Column:
    return to_json(struct(lit(level).alias("level"), *RISK_LEVELS[level][0]))


def fit_failure_risk(runs: DataFrame) -> DataFrame:
    """Fit the risk model from ``aggregate_run_facts``: total runs and runs with errors per ``RISK_LEVELS`` group."""
    program_counts = runs.groupBy("area", "subject", "program_id").agg(
        count("*").alias("runs"), count_if("had_error").alias("errors")
    )
    groups = [
        struct(lit(level).alias("level"), _risk_group_key(level).alias("name"))
        for level in RISK_LEVELS
    ]
    return (
        program_counts.select(inline(array(*groups)), "runs", "errors")
        .groupBy("level", "name")
        .agg(F.sum("runs").alias("runs"), F.sum("errors").alias("errors"))
    )


def score_failure_risk(runs: DataFrame, model: DataFrame) -> DataFrame:
    """Add each run's estimated error probability as ``risk``, which depends only on its program.

    Each level's error rate is shrunk towards its parent level's estimate. A program with a long history
    converges to its own rate, and an unseen program falls back to its subject or area. The top-level prior
    is the overall error rate, with Laplace smoothing so that it is defined even without any history.
    """
    error_count, run_count = (
        coalesce(F.sum(name), lit(0)) for name in ("errors", "runs")
    )
    global_prior = model.filter(col("level") == "area").agg(
        (error_count + 1) / (run_count + 2)
    )
    scored_runs = runs.withColumn("risk", global_prior.scalar())
    for level, (_, prior_weight) in RISK_LEVELS.items():
        level_counts = model.filter(col("level") == level).drop("level")
        smoothed_risk = (col("errors") + col("risk") * prior_weight) / (
            col("runs") + prior_weight
        )
        joined_df = skew_safe_join(
            scored_runs.withColumn("name", _risk_group_key(level)),
            level_counts,
            ["name"],
            "left",
        )
        scored_runs = joined_df.withColumn(
            "risk", coalesce(smoothed_risk, "risk")
        ).drop(*level_counts.columns)
    return scored_runs
