"""Run Spark SQL scripts with named string parameters, and audit the scripts in a job catalog."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_size,
    col,
    concat_ws,
    instr,
    isnull,
    lit,
    map_keys,
    max_by,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    substr,
    when,
)

from tallyhouse.functions.text import trim_whitespace
from tallyhouse.operators.skew import skew_safe_join

# The job group whose scripts are stored in the root folder instead of their catalog's folder.
SHARED_GROUP = "bm"

# Matches quoted text, comments and the cast operator, where a colon is not a parameter marker.
_NON_CODE_PATTERN = r"""(?s)'[^']*'|"[^"]*"|`[^`]*`|--[^\n]*|/\*.*?\*/|::"""
_PARAMETER_PATTERN = r":([A-Za-z_]\w*)"


class MissingParameterError(ValueError):
    """Raised when a script references a parameter that has no bound value."""


def run_parameterized_query(
    spark: SparkSession, query: str, params: Mapping[str, str]
) -> DataFrame:
    """Run SQL with ``:name`` markers. Values are bound as strings, which prevents SQL injection."""
    try:
        return spark.sql(
            query, args={name: str(value) for name, value in params.items()}
        )
    except AnalysisException as error:
        if error.getCondition() != "UNBOUND_SQL_PARAMETER":
            raise
        raise MissingParameterError(
            f"no value for the parameter {error.getMessageParameters()['name']}"
        ) from None


def audit_scripts(jobs: DataFrame, scripts: DataFrame) -> DataFrame:
    """Statically validate catalog jobs and their ``params`` against the latest saved version of each script.

    ``status`` is 'missing' if there is no script, 'empty' if it has no statements, 'unbound' if it uses parameters
    that the job's catalog does not declare (``unbound_params``), and 'ready' otherwise. ``blank_params`` lists the
    referenced parameters that would be bound to an empty string.
    """
    code = regexp_replace(max_by("script_text", "script_id"), _NON_CODE_PATTERN, " ")
    latest_scripts = scripts.groupBy("folder", "file_name").agg(
        F.max("script_id").alias("script_id"),
        code.rlike(r"[^\p{IsWhite_Space};\x{FEFF}]").alias("has_statement"),
        sort_array(
            array_distinct(regexp_extract_all(code, lit(_PARAMETER_PATTERN)))
        ).alias("used"),
    )
    path_columns = {
        "folder": when(col("mid") == SHARED_GROUP, "").otherwise(col("program_type")),
        "file_name": trim_whitespace(substr("pgm_id", instr("pgm_id", "/") + 1)),
    }
    unbound_params = array_except("used", map_keys("params"))
    status = (
        when(isnull("script_id"), "missing")
        .when(~col("has_statement").eqNullSafe(True), "empty")
        .when(array_size(unbound_params) > 0, "unbound")
        .otherwise("ready")
    )
    return skew_safe_join(
        jobs.withColumns(path_columns), latest_scripts, list(path_columns), "left"
    ).select(
        "line_id",
        "program_type",
        "pgm_id",
        "script_id",
        status.alias("status"),
        concat_ws(",", unbound_params).alias("unbound_params"),
        concat_ws(",", F.filter("used", lambda name: col("params")[name] == "")).alias(
            "blank_params"
        ),
    )
