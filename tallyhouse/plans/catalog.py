"""Batch jobs for the manually maintained control lists that define which scripts run nightly."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from tallyhouse.functions.byte_width import register_byte_functions
from tallyhouse.operators import control_lists, launch, scripts
from tallyhouse.operators.changes import union_all
from tallyhouse.operators.control_lists import CATALOG_FIELDS
from tallyhouse.operators.run_summary import latest_runs
from tallyhouse.sources.folders import resolve_output_folder
from tallyhouse.sources.formats import JSON_LINES
from tallyhouse.sources.inputs import input_views, read_input
from tallyhouse.sources.published import ReplaceTable
from tallyhouse.sources.text_files import read_text, read_text_files

# Defaults for the jobs below when they are called without launch arguments.
STANDARD_LAUNCHES = {
    "nightly": {},
    "rerun": {"mid": "bill", "job_d": "20260215", "job_seq": "7"},
}
STANDARD_SELECTORS = [
    *({"mid": group} for group in ("all", "dw_all", "dm_all", "bill", "card", "temp")),
    *(
        {"pgm_id": script}
        for script in ("AEBPAY_실시간승인수신.sql", "auth/AEBPAY_실시간승인수신.sql")
    ),
]
MERCHANT_SALES_PARAMS = {
    "table_name": "slip_extracts",
    "standard_date": "20260101",
    "program_id": "it's; -- 점검 01",
}


def read_control_csv(
    spark: SparkSession, data_dir: str, lists_dir: str | None = None
) -> DataFrame:
    """Parse the control lists into field names and cleaned values."""
    return control_lists.read_control_csv(
        _read_control_lines(spark, data_dir, lists_dir)
    )


def export_job_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lists_dir: str | None = None,
) -> DataFrame:
    """Export the cleaned warehouse and mart job lists as JSON, and read them back as one catalog."""
    catalog = control_lists.job_catalog(_read_control_lines(spark, data_dir, lists_dir))
    export_table = ReplaceTable(
        resolve_output_folder(spark, out_dir) / "job_catalog",
        ["program_type"],
        JSON_LINES,
    )
    return export_table.store(catalog).select(*catalog.columns)


def select_jobs(
    spark: SparkSession,
    data_dir: str,
    lists_dir: str | None = None,
    environment: str | None = None,
    **arguments: str,
) -> DataFrame:
    """List the enabled jobs matching a ``mid`` or ``pgm_id`` selector, defaulting to the standard selectors."""
    selectors = {
        " ".join(selector.values()): selector
        for selector in ([arguments] if arguments else STANDARD_SELECTORS)
    }
    catalog = control_lists.job_catalog(_read_control_lines(spark, data_dir, lists_dir))
    selected = launch.select_jobs(
        catalog, load_environment(spark, environment), selectors
    )
    return selected.select(
        col("launch").alias("selector"), "line_id", "program_type", "mid", "pgm_id"
    )


def job_launch_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lists_dir: str | None = None,
    environment: str | None = None,
    **arguments: str,
) -> DataFrame:
    """Dry-run a launch: list its jobs with their execution order and parameters."""
    settings = load_environment(spark, environment)
    catalog = export_job_catalog(spark, data_dir, out_dir, lists_dir)
    plan = launch.launch_plan(
        catalog, settings, {"requested": arguments} if arguments else STANDARD_LAUNCHES
    )
    stored_plan = ReplaceTable(
        resolve_output_folder(spark, out_dir) / "launch_plan"
    ).store(plan)
    params = explode("params").alias("param_name", "param_value")
    return stored_plan.select(
        "launch", "job_no", "program_type", "line_id", "pgm_id", params
    )


def audit_job_scripts(
    spark: SparkSession,
    data_dir: str,
    lists_dir: str | None = None,
    environment: str | None = None,
    **arguments: str,
) -> DataFrame:
    """Check the selected jobs for missing scripts, empty scripts and unbound parameters before a launch."""
    settings = load_environment(spark, environment)
    launches = {"requested": arguments}
    selected = launch.select_jobs(
        control_lists.job_catalog(_read_control_lines(spark, data_dir, lists_dir)),
        settings,
        launches,
    )
    jobs = launch.resolve_job_params(selected, settings, launches)
    return scripts.audit_scripts(jobs, read_input(spark, data_dir, "job_scripts"))


def parameterized_query(
    spark: SparkSession, data_dir: str, script: str | None = None, **params: str
) -> DataFrame:
    """Run a SQL file with named parameters against the input tables, defaulting to the daily merchant sales query."""
    sql_text = (
        read_text(spark, script) if script else _read_resource("merchant_sales.sql")
    )
    register_byte_functions(spark)
    with input_views(spark, data_dir):
        return scripts.run_parameterized_query(
            spark, sql_text, params if script else MERCHANT_SALES_PARAMS | params
        )


def job_outcome_totals(
    spark: SparkSession, data_dir: str, lists_dir: str | None = None
) -> DataFrame:
    """Count enabled jobs by the outcome of their latest logged run, per catalog and overall."""
    catalog = control_lists.job_catalog(_read_control_lines(spark, data_dir, lists_dir))
    runs = latest_runs(read_input(spark, data_dir, "step_calls"))
    return launch.count_job_outcomes(launch.get_job_outcomes(catalog, runs))


def load_environment(
    spark: SparkSession, path: str | None = None
) -> launch.Environment:
    """Load the environment config from a JSON file, defaulting to the one bundled with the package."""
    return launch.parse_environment(
        read_text(spark, path) if path else _read_resource("environment.json")
    )


def _read_resource(name: str) -> str:
    return (
        resources.files(__package__)
        .joinpath("resources", name)
        .read_text(encoding="utf-8")
    )


def _read_control_lines(
    spark: SparkSession, data_dir: str, lists_dir: str | None
) -> DataFrame:
    """Read control lines from the CSV files in ``<lists_dir>/<list type>/``, or from the input table by default."""
    if lists_dir is None:
        return read_input(spark, data_dir, "control_lines")
    files = union_all(
        read_text_files(spark, f"{lists_dir}/{list_type}", "*.csv").withColumn(
            "list_type", lit(list_type)
        )
        for list_type in (*CATALOG_FIELDS, "profile")
    )
    if files.isEmpty():
        raise FileNotFoundError(
            f"no CSV lists in the dw, dm or profile folder of {lists_dir}"
        )
    return control_lists.split_files_into_lines(files)
