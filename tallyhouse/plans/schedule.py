"""Jobs that analyse the job scheduler export."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import schedule
from tallyhouse.operators.control_lists import job_catalog
from tallyhouse.operators.run_summary import latest_runs
from tallyhouse.operators.steps import RUN_KEY, parse_calls
from tallyhouse.plans.defaults import LAST_BUSINESS_DATE, STAT_DATE
from tallyhouse.sources.folders import resolve_output_folder
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.published import ReplaceTable


def pivot_job_attributes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot the export's attribute rows into a table with one row per job."""
    pivoted_jobs = schedule.pivot_job_attributes(_read_job_attributes(spark, data_dir))
    return ReplaceTable(resolve_output_folder(spark, out_dir) / "scheduler_jobs").store(
        pivoted_jobs
    )


def job_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List job dependencies, flagging self-dependencies and unknown upstream jobs."""
    return schedule.classify_job_dependencies(_read_job_attributes(spark, data_dir))


def job_dependency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group jobs that can run in parallel into topological levels and flag jobs blocked by a dependency cycle."""
    return schedule.compute_dependency_levels(_read_job_attributes(spark, data_dir))


def job_migration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group jobs that must migrate together, using the connected components of the dependency graph."""
    return schedule.assign_migration_groups(_read_job_attributes(spark, data_dir))


def job_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's earliest start and finish from its dependencies and its latest run duration."""
    return schedule.compute_critical_path(
        _read_job_attributes(spark, data_dir), _read_latest_runs(spark, data_dir)
    )


def failed_job_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the jobs downstream of a program whose latest run failed, each with its nearest upstream failure."""
    return schedule.find_impacted_jobs(
        _read_job_attributes(spark, data_dir), _read_latest_runs(spark, data_dir)
    )


def schedule_catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the job catalog, scheduler and run log to find programs that are unlisted, unscheduled or never run."""
    catalog = job_catalog(read_input(spark, data_dir, "control_lines"))
    return schedule.audit_schedule_catalog(
        catalog,
        _read_job_attributes(spark, data_dir),
        _read_latest_runs(spark, data_dir),
    )


def audit_scheduled_runs(
    spark: SparkSession,
    data_dir: str,
    first: str = STAT_DATE,
    last: str = LAST_BUSINESS_DATE,
) -> DataFrame:
    """Classify each run scheduled between ``first`` and ``last`` as on time, outside its window or missed."""
    runs = (
        parse_calls(read_input(spark, data_dir, "step_calls"))
        .select(*RUN_KEY)
        .distinct()
    )
    return schedule.audit_scheduled_runs(
        _read_job_attributes(spark, data_dir), runs, first, last
    )


def _read_job_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "job_attributes")


def _read_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_runs(read_input(spark, data_dir, "step_calls"))
