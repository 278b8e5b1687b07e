"""Jobs that monitor ETL loads using the run log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.times import timestamp_ntz_literal
from tallyhouse.operators import monitoring, run_models
from tallyhouse.operators.run_summary import aggregate_run_facts, aggregate_run_outcomes
from tallyhouse.operators.steps import RUN_KEY, parse_calls, prepare_steps
from tallyhouse.plans.defaults import NEW_BATCH_FROM, STALL_CHECK_TIME
from tallyhouse.sources.folders import resolve_output_folder
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.published import ReplaceTable


def daily_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run counts (total, finished, failed, with hidden errors) and rows processed per day and area."""
    return monitoring.summarize_daily_loads(
        aggregate_run_facts(_read_steps(spark, data_dir))
    )


def stalled_runs(
    spark: SparkSession,
    data_dir: str,
    as_of: str = STALL_CHECK_TIME,
    silent_hours: int = 24,
) -> DataFrame:
    """List runs that have neither finished nor failed and have been inactive for more than ``silent_hours``."""
    return monitoring.stalled_runs(
        aggregate_run_facts(_read_steps(spark, data_dir)),
        as_of,
        timedelta(hours=silent_hours),
    )


def failed_run_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed run to the next completed run with the same program and base date."""
    return monitoring.find_recovery_runs(
        aggregate_run_outcomes(_read_calls(spark, data_dir))
    )


def slowest_steps(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """List the slowest steps per area and month as candidates for tuning."""
    return monitoring.get_slowest_steps(_read_steps(spark, data_dir), count)


def peak_run_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent runs per day, for capacity planning on the target system."""
    return monitoring.compute_peak_run_concurrency(
        parse_calls(_read_calls(spark, data_dir))
    )


def log_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time loads spend blocked on logging and how much a single flush per run would save."""
    return monitoring.estimate_log_overhead(_read_steps(spark, data_dir))


def approx_step_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail percentiles of step duration per area and month."""
    return monitoring.compute_step_percentiles(_read_steps(spark, data_dir))


def step_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the fixed overhead and per-row cost of each step type to identify where batching would help."""
    return run_models.fit_step_cost_model(_read_steps(spark, data_dir))


def run_failure_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learn_before: str = NEW_BATCH_FROM,
) -> DataFrame:
    """Train an error probability model on runs started before ``learn_before`` and score the remaining runs."""
    runs = aggregate_run_outcomes(_read_calls(spark, data_dir))
    is_training_run = col("run_start") < timestamp_ntz_literal(learn_before)
    output_folder = resolve_output_folder(spark, out_dir)
    model = ReplaceTable(output_folder / "failure_risk_model").store(
        run_models.fit_failure_risk(runs.filter(is_training_run))
    )
    scored_runs = run_models.score_failure_risk(runs.filter(~is_training_run), model)
    return ReplaceTable(output_folder / "failure_risks").store(
        scored_runs.select(*RUN_KEY, "had_error", "risk")
    )


def _read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "step_calls")


def _read_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_steps(_read_calls(spark, data_dir))
