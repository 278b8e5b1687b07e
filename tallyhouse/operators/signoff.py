"""Determine whether each table's migration is ready for sign-off."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    concat_ws,
    isnotnull,
    max_by,
    struct,
)

from tallyhouse.operators.findings import TABLE_KEY
from tallyhouse.operators.schema_drift import compare_column_definitions
from tallyhouse.operators.snapshots import (
    DAY_KEY,
    SIDES,
    get_latest_snapshot_pairs,
    reconcile_snapshots,
)


def build_migration_signoff(
    catalog: DataFrame, snapshots: DataFrame, runs: DataFrame
) -> DataFrame:
    """Validate the schema, latest snapshots and latest load of each existing table.

    Each check is aggregated to one row per table before joining, and only the latest date's snapshots are parsed.
    """
    schema_checks = (
        compare_column_definitions(catalog)
        .groupBy(*TABLE_KEY)
        .agg(
            bool_or(isnotnull("actual")).alias("exists"),
            bool_and("same").alias("schema_ok"),
        )
        .filter(col("exists"))
        .withColumn("full_name", concat_ws(".", *TABLE_KEY))
    )
    latest_snapshots = (
        get_latest_snapshot_pairs(snapshots)
        .groupBy("table_name")
        .agg(
            F.max("stat_dt").alias("stat_dt"),
            *(max_by(side, "stat_dt").alias(side) for side in SIDES)
        )
    )
    data_checks = (
        reconcile_snapshots(latest_snapshots)
        .groupBy(*DAY_KEY)
        .agg(bool_and(col("status") == "match"))
        .toDF("full_name", "checked_dt", "data_ok")
    )
    load_checks = runs.groupBy(col("last_target").alias("full_name")).agg(
        F.max("run_start").alias("last_run_start"),
        max_by("complete", struct("run_start", "program_id")).alias("load_ok"),
    )
    signed_off = (col("schema_ok") & col("data_ok") & col("load_ok")).eqNullSafe(True)
    return (
        schema_checks.join(data_checks, "full_name", "left")
        .join(load_checks, "full_name", "left")
        .select(
            *TABLE_KEY,
            "schema_ok",
            "checked_dt",
            "data_ok",
            "last_run_start",
            "load_ok"
        )
        .withColumn("signed_off", signed_off)
    )
