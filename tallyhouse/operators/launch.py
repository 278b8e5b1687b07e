"""Build launch plans (ordered jobs and their parameters) from the job catalog, environment and launch arguments."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat_ws,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.operators.control_lists import CATALOG_FIELDS, is_enabled, program
from tallyhouse.operators.skew import range_bucket_id, skew_safe_join, with_row_number

Arguments = Mapping[str, str]

ARGUMENT_NAMES = (
    "mid",
    "pgm_id",
    "job_d",
    "target_table",
    "job_seq",
    "temp_table",
    "tbl_nm",
)

# Per catalog, maps each script parameter to the record field (or same-named launch argument) that supplies it.
CATALOG_PARAMETER_FIELDS = {
    "dw": {
        "target_table": "target_table",
        "job_seq": "job_seq",
        "temp_table": "temp_table",
    },
    "dm": {"table_name": "tbl_nm"},
}


@dataclass(frozen=True)
class CatalogSettings:
    """Environment settings for one catalog: job date, job groups and script parameter names."""

    job_d: str = ""
    mids: Sequence[str] = ()
    params: Sequence[str] = ()


Environment = Mapping[str, CatalogSettings]


def parse_environment(json_text: str) -> Environment:
    """Parse environment settings from a JSON object with a section for each catalog."""
    config = json.loads(json_text)
    if not isinstance(config, dict):
        raise ValueError("the environment must be a JSON object")
    environment = {}
    for program_type in CATALOG_FIELDS:
        section = config.get(program_type) or {}
        if not isinstance(section, dict):
            raise ValueError(
                f"the environment's {program_type} section must be a JSON object"
            )
        job_d = section.get("job_d") or ""
        mids = section.get("mids") or []
        params = section.get("params") or []
        if not (
            isinstance(job_d, str)
            and isinstance(mids, list)
            and isinstance(params, list)
        ):
            raise ValueError(
                f"in the environment's {program_type} section, job_d must be text and mids and params lists"
            )
        environment[program_type] = CatalogSettings(
            job_d.strip(), mids, list(dict.fromkeys(map(str, params)))
        )
    return environment


def select_jobs(
    catalog: DataFrame, environment: Environment, launches: Mapping[str, Arguments]
) -> DataFrame:
    """Select the enabled jobs for every launch in a single scan, adding the launch name as ``launch``.

    ``mid`` is ``all``, ``<catalog>_all``, or a job group listed in the catalog's environment settings.
    ``pgm_id`` selects one script, as either ``<script>`` or ``<group>/<script>``.
    """
    launch_matches = [
        when(_job_selection_condition(environment, arguments), name)
        for name, arguments in launches.items()
    ]
    return (
        catalog.filter(is_enabled())
        .withColumn("launch", explode(array(*launch_matches)))
        .dropna(subset="launch")
    )


def _job_selection_condition(environment: Environment, arguments: Arguments) -> Column:
    if unknown_arguments := set(arguments) - set(ARGUMENT_NAMES):
        raise ValueError(
            f"unknown launch arguments {sorted(unknown_arguments)}; known are {', '.join(ARGUMENT_NAMES)}"
        )
    job_group = arguments.get("mid") or "all"
    program_type = col("program_type")
    if job_group == "all":
        condition = lit(True)
    elif job_group in [f"{name}_all" for name in environment]:
        condition = program_type == job_group.removesuffix("_all")
    else:
        matching_types = [
            name for name, settings in environment.items() if job_group in settings.mids
        ]
        condition = program_type.isin(matching_types) & (col("mid") == job_group)
    if script := arguments.get("pgm_id"):
        condition &= lit(script).isin(col("pgm_id"), concat_ws("/", "mid", "pgm_id"))
    return condition


def number_jobs(selected_jobs: DataFrame) -> DataFrame:
    """Add ``job_no``, the execution order within a launch. Warehouse jobs precede the mart jobs that depend on them."""
    order_by = [
        array_position(lit(list(CATALOG_FIELDS)), col("program_type")),
        "line_id",
    ]
    return with_row_number(
        selected_jobs,
        "job_no",
        ["launch"],
        order_by,
        range_bucket_id(selected_jobs, order_by),
    )


def resolve_job_params(
    selected_jobs: DataFrame,
    environment: Environment,
    launches: Mapping[str, Arguments],
) -> DataFrame:
    """Add ``params``, a map of the parameters declared for each job's catalog.

    Launch arguments take precedence, then the environment, then the catalog record. Unset parameters are empty strings.
    """
    params = create_map().cast("map<string,string>")
    for launch, arguments in launches.items():
        for program_type, settings in environment.items():
            overrides = {"job_d": settings.job_d} | {
                name: value for name, value in arguments.items() if value
            }
            param_fields = {"standard_date": "job_d"} | CATALOG_PARAMETER_FIELDS[
                program_type
            ]
            param_values = {
                name: lit(overrides[field]) if overrides.get(field) else col(field)
                for name, field in param_fields.items()
            }
            param_values["program_id"] = program()
            entries = [
                part
                for name in settings.params
                for part in (lit(name), param_values.get(name, lit("")))
            ]
            condition = (col("launch") == launch) & (
                col("program_type") == program_type
            )
            params = when(condition, create_map(*entries)).otherwise(params)
    return selected_jobs.withColumn("params", params)


def launch_plan(
    catalog: DataFrame, environment: Environment, launches: Mapping[str, Arguments]
) -> DataFrame:
    """Return the jobs for each launch, with their ``job_no`` and ``params``."""
    return resolve_job_params(
        number_jobs(select_jobs(catalog, environment, launches)), environment, launches
    )


def get_job_outcomes(catalog: DataFrame, latest_runs: DataFrame) -> DataFrame:
    """Return each enabled job with the ``status`` of its program's latest run: success, failed or missing."""
    status = when(col("complete"), "success").otherwise("failed")
    outcomes = latest_runs.select("program_id", status.alias("status"))
    jobs = catalog.filter(is_enabled()).withColumn("program_id", program())
    return skew_safe_join(jobs, outcomes, ["program_id"], "left").fillna(
        "missing", ["status"]
    )


def count_job_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count jobs by ``status`` per catalog and overall. Missing jobs also count as failed; all jobs count as done."""
    status = col("status")
    scopes = {
        program_type: col("program_type") == program_type
        for program_type in CATALOG_FIELDS
    } | {"all": lit(True)}
    totals = [
        struct(
            lit(name).alias("program_type"),
            count_if(in_scope).alias("total_jobs"),
            count_if(in_scope).alias("done_jobs"),
            count_if(in_scope & (status == "success")).alias("success_jobs"),
            count_if(in_scope & (status != "success")).alias("failed_jobs"),
            count_if(in_scope & (status == "missing")).alias("missing_jobs"),
        )
        for name, in_scope in scopes.items()
    ]
    return outcomes.agg(array(*totals).alias("totals")).select(inline("totals"))
