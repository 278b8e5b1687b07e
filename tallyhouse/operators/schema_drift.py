"""Detect schema drift between a database and its data dictionary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    isnotnull,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from tallyhouse.operators.findings import (
    COLUMN_KIND,
    TABLE_KEY,
    TABLE_KIND,
    TYPE_KIND,
    first_findings,
    render_findings,
    report_text,
)
from tallyhouse.operators.skew import skew_safe_join

SIDES = ("actual", "declared")
_TYPE_PARTS = ("type", "length", "scale")


def _presence_label(in_actual: Column, in_declared: Column) -> Column:
    return (
        when(in_actual & in_declared, "both")
        .when(in_actual, "actual")
        .otherwise("declared")
    )


def list_catalog_tables(catalog: DataFrame) -> DataFrame:
    """List the tables from either side, with ``found_in`` set to 'actual', 'declared' or 'both'."""
    found_in = _presence_label(*(bool_or(col("side") == side) for side in SIDES))
    return (
        catalog.filter(col("side").isin(*SIDES))
        .groupBy(*TABLE_KEY)
        .agg(found_in.alias("found_in"))
    )


def compare_column_definitions(catalog: DataFrame) -> DataFrame:
    """Return each column's latest ``actual`` and ``declared`` definitions, with ``same`` true if they match."""
    definition = struct(*(col(f"data_{part}").alias(part) for part in _TYPE_PARTS))
    latest_definitions = [
        max_by(definition, when(col("side") == side, col("entry_id"))).alias(side)
        for side in SIDES
    ]
    columns = (
        catalog.filter(col("side").isin(*SIDES))
        .groupBy(*TABLE_KEY, "column_name")
        .agg(*latest_definitions)
    )
    return columns.withColumn("same", col("actual").eqNullSafe(col("declared")))


def detect_schema_drift(
    catalog: DataFrame, tables: DataFrame | None = None
) -> DataFrame:
    """Return a finding for each table or column missing from one side, and for each type mismatch.

    ``tables`` limits the check to a subset of the ``list_catalog_tables`` output.
    """
    mismatched_columns = compare_column_definitions(catalog).filter(~col("same"))
    tables = list_catalog_tables(catalog) if tables is None else tables
    in_both = col("found_in") == "both"
    found_in = _presence_label(*map(isnotnull, SIDES))
    column_drift = skew_safe_join(
        mismatched_columns, tables.filter(in_both).select(*TABLE_KEY), TABLE_KEY
    ).select(
        *TABLE_KEY,
        "column_name",
        when(found_in == "both", TYPE_KIND).otherwise(COLUMN_KIND).alias("kind"),
        found_in.alias("found_in"),
        *(
            col(side)[part].alias(f"{side}_{part}")
            for side in SIDES
            for part in _TYPE_PARTS
        ),
    )
    return column_drift.unionByName(
        tables.filter(~in_both).withColumn("kind", lit(TABLE_KIND)),
        allowMissingColumns=True,
    )


def build_drift_report(tables: DataFrame, drift: DataFrame) -> DataFrame:
    """Build one pass/fail row per table, with finding counts and report text."""
    count_columns = {
        "table_findings": TABLE_KIND,
        "column_findings": COLUMN_KIND,
        "type_findings": TYPE_KIND,
    }
    list_columns = {"listed_columns": COLUMN_KIND, "listed_types": TYPE_KIND}
    kind = col("kind")
    counts = drift.groupBy(*TABLE_KEY).agg(
        *(count_if(kind == value).alias(name) for name, value in count_columns.items())
    )
    list_exprs = {
        name: collect_list(when(kind == value, col("column_name")))
        for name, value in list_columns.items()
    }
    reports = (
        render_findings(first_findings(_drift_to_findings(drift)))
        .groupBy(*TABLE_KEY)
        .agg(
            report_text().alias("report"),
            *(sort_array(value).alias(name) for name, value in list_exprs.items()),
        )
    )
    return (
        tables.join(counts, TABLE_KEY, "left")
        .join(reports, TABLE_KEY, "left")
        .select(
            *TABLE_KEY,
            isnotnull("table_findings").cast("long").alias("result_flag"),
            *(coalesce(name, lit(0)).alias(name) for name in count_columns),
            *(coalesce(name, array()).alias(name) for name in list_columns),
            "report",
        )
    )


def _drift_to_findings(drift: DataFrame) -> DataFrame:
    """Convert drift rows to the checker findings format, using the column name as the report sort key."""
    declared_type = concat_ws(" ", *(col(f"declared_{part}") for part in _TYPE_PARTS))
    message = (
        when(col("found_in") == "actual", "not in the dictionary")
        .when(col("found_in") == "declared", "not in the database")
        .otherwise(concat(lit("declared as ["), declared_type, lit("]")))
    )
    actual_type_columns = {
        f"data_{part}": col(f"actual_{part}") for part in _TYPE_PARTS
    }
    return drift.withColumns(
        {"finding_id": col("column_name"), "message": message, **actual_type_columns}
    )
