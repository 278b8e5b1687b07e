"""Jobs that take validation snapshots of tables and evaluate their history."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    from_json,
    lit,
    map_concat,
)

from tallyhouse.functions.stats_json import METRIC_TYPE
from tallyhouse.functions.text import named
from tallyhouse.functions.times import business_clock, day, timestamp_ntz_literal
from tallyhouse.operators import (
    listed_tables,
    profile_specs,
    profiles,
    signoff,
    snapshots,
)
from tallyhouse.operators.changes import literal_table, union_all
from tallyhouse.operators.control_lists import parse_control_records
from tallyhouse.operators.listed_tables import TableSpec
from tallyhouse.operators.profiles import assemble_snapshot, exact
from tallyhouse.operators.run_summary import aggregate_run_outcomes
from tallyhouse.operators.snapshots import SIDES
from tallyhouse.plans.defaults import (
    FIRST_BUSINESS_DATE,
    LAST_BUSINESS_DATE,
    STAT_DATE,
    STAT_MONTH,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources import periods
from tallyhouse.sources.folders import (
    Folder,
    materialized,
    resolve_output_folder,
    temporary_folder,
)
from tallyhouse.sources.inputs import SCHEMAS, find_table, read_input, read_inputs
from tallyhouse.sources.published import ReplaceTable
from tallyhouse.sources.tables import AppendTable, append_rows, get_or_create_table

log = logging.getLogger(__name__)

PROFILED_TABLES = ("bill_lines", "bill_headers", "credit_items", "slip_extracts")
LISTED_METRICS = {
    "distinct_cards": "distinct_카드번호",
    "settled_amount": "sum_정산금액",
}
INSPECTED_TABLES = (
    "bill_lines",
    "bill_headers",
    "credit_items",
    "step_calls",
    "report_history",
    "retired_table",
)

# (table, period column, period granularity, sum columns) for the tables that both systems deliver.
RECONCILED_TABLES = (
    ("slip_extracts", "stat_dt", "day", ("product_amount", "purchase_count")),
    ("slip_extracts", "stat_ym", "month", ("sales_amount",)),
    ("snapshot_history", "created_at", "day", ("all_cnt",)),
)

# (table, period column, period, ID column) for the scans that spot-check the period filters.
PERIOD_SCANS = [
    ("bill_lines", "due_date", "202601", "bill_no"),
    ("slip_extracts", "stat_dt", "20260101", "slip_no"),
    ("slip_extracts", "stat_ym", "202601", "slip_no"),
    ("step_calls", "called_at", "20260301", "call_seq"),
]


def validation_snapshot_flat(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stat_dt: str = STAT_DATE,
    seq: int = 1,
) -> DataFrame:
    """Snapshot the total row count, period count and period sum of bill lines (daily) and slips (monthly)."""
    stat_date = date.fromisoformat(stat_dt)

    def build_snapshot(
        name: str,
        column: str,
        period: str,
        sum_column: str,
        filter_type: str,
        period_label: str,
    ) -> DataFrame:
        df = read_input(spark, data_dir, name)
        in_period = periods.in_period(df, column, period)
        sums = {"filtered_sum": exact(df, sum_column)}
        summary_df = profiles.validation_summary(df, {name: lit(True)}, in_period, sums)
        return assemble_snapshot(
            summary_df,
            day(stat_date),
            seq,
            profiles.build_flat_json(filter_type, period_label),
        )

    daily_df = build_snapshot(
        "bill_lines",
        "due_date",
        f"{stat_date:%Y%m%d}",
        "amount",
        "stat_dt",
        stat_date.isoformat(),
    )
    monthly_df = build_snapshot(
        "slip_extracts",
        "stat_ym",
        f"{stat_date:%Y%m}",
        "sales_amount",
        "stat_ym",
        f"{stat_date:%Y%m}",
    )
    stats_schema = f"filter_type string, stat_dt string, stat_ym string, filtered_count bigint, filtered_sum {METRIC_TYPE}"
    filter_value = coalesce("stats.stat_dt", "stats.stat_ym").alias("filter_value")
    stored_df = _write_snapshots(
        union_all([daily_df, monthly_df]), out_dir, stats_schema
    )
    fields = [
        "stats.filter_type",
        filter_value,
        "stats.filtered_count",
        "stats.filtered_sum",
    ]
    return stored_df.select("*", *fields).drop("stats")


def validation_snapshot_nested(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stat_dt: str = STAT_DATE,
    seq: int = 1,
) -> DataFrame:
    """Snapshot each system's total slip count, along with the count and labelled sums for one day."""
    stat_date = date.fromisoformat(stat_dt)
    slips_df = read_input(spark, data_dir, "slip_extracts")
    sums = {
        "상품금액": exact(slips_df, "product_amount"),
        "구매횟수": col("purchase_count"),
    }
    side_filters = {f"{side}.slips": col("side") == side for side in SIDES}
    in_period = periods.in_period(slips_df, "stat_dt", f"{stat_date:%Y%m%d}")
    summary_df = profiles.validation_summary(slips_df, side_filters, in_period, sums)
    snapshots_df = assemble_snapshot(
        summary_df,
        day(stat_date),
        seq,
        profiles.build_nested_json("stat_dt", stat_date.isoformat(), sums),
    )
    stored_df = _write_snapshots(
        snapshots_df,
        out_dir,
        f"filtered_count bigint, metrics struct<`상품금액` {METRIC_TYPE}, `구매횟수` bigint>",
    )
    flattened_df = stored_df.select(
        "*", "stats.filtered_count", "stats.metrics.*"
    ).drop("stats")
    return flattened_df.withColumnsRenamed(
        {"상품금액": "product_amount", "구매횟수": "purchase_count"}
    )


def validation_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "bill_lines",
    column: str = "loaded_at",
    period: str = STAT_MONTH,
    sums: tuple[str, ...] = ("amount", "paid"),
) -> DataFrame:
    """Append a table's total row count, period count and period sums as the next version for that table and date."""
    df = read_input(spark, data_dir, table)
    stat_dt = day(periods.first_day(period))
    in_period = periods.in_period(df, column, period)
    sum_columns = {name: exact(df, name) for name in sums}
    summary_df = profiles.validation_summary(
        df, {table: lit(True)}, in_period, sum_columns
    )
    snapshot_df = assemble_snapshot(
        summary_df,
        stat_dt,
        snapshots.FIRST_SEQ,
        profiles.build_nested_json(column, period, sums),
    )
    return _append_versions(_summary_table(spark, out_dir), snapshot_df).drop(
        "created_at"
    )


def inspect_listed_tables(
    spark: SparkSession,
    data_dir: str,
    tables: tuple[str, ...] = INSPECTED_TABLES,
    sample_size: int = 10,
) -> DataFrame:
    """Return the row count and sample rows of each listed table in a system's folder, flagging missing tables."""
    if not tables:
        raise ValueError("the list of tables is empty")
    null_stats_df = listed_tables.inspect_table(spark.range(0), 0)
    null_stats_df = null_stats_df.select(
        *(lit(None).cast(dtype).alias(name) for name, dtype in null_stats_df.dtypes)
    )

    def inspect_by_name(name: str) -> DataFrame:
        df = find_table(spark, data_dir, name)
        stats_df = (
            null_stats_df
            if df is None
            else listed_tables.inspect_table(df, sample_size)
        )
        return stats_df.select(
            lit(name).alias("table_name"), lit(df is not None).alias("found"), "*"
        )

    return union_all(map(inspect_by_name, dict.fromkeys(tables)))


def reconcile_listed_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target_dir: str | None = None,
    tables: Sequence = RECONCILED_TABLES,
    seq: int = 1,
) -> DataFrame:
    """Snapshot every period of the listed tables in both systems, and compare the latest versions metric by metric.

    Source tables are read from ``data_dir`` and target tables from ``target_dir``. Without ``target_dir``, each table
    holds the rows of both systems, identified by its ``side`` column. Invalid specs are written to ``list_problems``.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    valid_specs = _load_valid_specs(
        [TableSpec(*entry) for entry in tables], data_dir, target_dir, output_folder
    )
    summary_tables = {
        side: AppendTable(output_folder / side / "validation_summary") for side in SIDES
    }
    with temporary_folder(spark) as scratch_folder:
        snapshots_df = union_all(
            listed_tables.build_period_snapshots(spec, *side_dfs, seq)
            for spec, side_dfs in valid_specs
        )
        snapshots_df = materialized(snapshots_df, scratch_folder)
        for side, table in summary_tables.items():
            table.commit(snapshots_df.filter(col("side") == side).drop("side"))
    stored_df = union_all(
        table.read().withColumn("side", lit(side))
        for side, table in summary_tables.items()
    )
    listing_df = listed_tables.parse_snapshots(
        stored_df.orderBy("table_name", "seq", "stat_dt", "side")
    )
    listing_df = ReplaceTable(output_folder / "snapshot_listing").store(listing_df)
    spec_keys = [lit([spec.table_name, spec.period_column]) for spec, _ in valid_specs]
    comparison_df = listed_tables.compare_latest_snapshots(
        listing_df.filter(array("table_name", "period_column").isin(spec_keys))
    )
    return ReplaceTable(output_folder / "listed_table_reconciliation").store(
        comparison_df
    )


def _load_valid_specs(
    specs: Sequence[TableSpec],
    data_dir: str,
    target_dir: str | None,
    output_folder: Folder,
) -> list[tuple[TableSpec, list[DataFrame]]]:
    """Return each valid spec with its source and target DataFrames. Log and store the invalid specs."""

    def read_side(name: str, side: str, folder: str) -> DataFrame | None:
        df = find_table(output_folder.spark, folder, name)
        if target_dir or df is None:
            return df
        return df.filter(col("side") == side) if "side" in df.columns else None

    valid_specs, problems = {}, []
    for spec in specs:
        key = spec.table_name, spec.period_column
        side_dfs = [
            read_side(spec.table_name, *side_and_dir)
            for side_and_dir in zip(SIDES, (data_dir, target_dir or data_dir))
        ]
        if problem := (
            "it is listed twice"
            if key in valid_specs
            else next(filter(None, map(spec.problem, side_dfs)), None)
        ):
            log.warning("skipped %s by %s because %s", *key, problem)
            problems.append((*key, problem))
        else:
            valid_specs[key] = spec, side_dfs
    schema = "table_name string, period_column string, problem string"
    ReplaceTable(output_folder / "list_problems").commit(
        literal_table(output_folder.spark, problems, schema)
    )
    if not valid_specs:
        raise ValueError(
            f"no entry of the list can be applied; see {output_folder.path}/list_problems"
        )
    return list(valid_specs.values())


def list_validation_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stat_dt: str = STAT_DATE,
) -> DataFrame:
    """List the metrics of all flat and nested snapshots in the validation summary, by table and version.

    If the summary table does not exist yet, it is first seeded with the snapshots for ``stat_dt``.
    """
    out_dir = resolve_output_folder(spark, out_dir).path
    summary_table = _summary_table(spark, out_dir)
    if not summary_table.batches():
        validation_snapshot_flat(spark, data_dir, out_dir, stat_dt)
        validation_snapshot_nested(spark, data_dir, out_dir, stat_dt)
    metadata_columns = ["table_name", "seq", "stat_dt", "period_column", "layout"]
    listing_df = listed_tables.parse_snapshots(
        summary_table.read().orderBy(*metadata_columns[:3])
    )
    return listing_df.select(
        *metadata_columns, explode("metrics").alias("metric", "metric_value")
    )


def _summary_table(spark: SparkSession, out_dir: str | None) -> AppendTable:
    return AppendTable(resolve_output_folder(spark, out_dir) / "validation_summary")


def _append_versions(table: AppendTable, snapshots_df: DataFrame) -> DataFrame:
    """Append snapshots with ``seq`` renumbered to follow any existing versions, and return the stored rows."""
    if not table.batches():
        return table.store(snapshots_df)
    renumbered_df = snapshots.with_next_seq(snapshots_df.drop("seq"), table.read())
    return table.store(renumbered_df.select(*snapshots_df.columns))


def _write_snapshots(rows: DataFrame, out_dir: str | None, layout: str) -> DataFrame:
    """Append to the validation summary; return the stored rows with their JSON parsed as ``stats``."""
    stored_df = _summary_table(rows.sparkSession, out_dir).store(rows)
    return stored_df.drop("created_at").withColumn(
        "stats", from_json("filter_stats_json", layout)
    )


def profile_from_specs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    side: str = "target",
    allowed: tuple[str, ...] = PROFILED_TABLES,
) -> DataFrame:
    """Run each enabled profile spec, append the result as its next snapshot version and return one row per metric."""
    output_folder = resolve_output_folder(spark, out_dir)
    tables = {name: read_input(spark, data_dir, name) for name in allowed}
    control_lines_df, history_df = read_inputs(
        spark, data_dir, "control_lines", "snapshot_history"
    )

    def log_skipped_specs(specs_df: DataFrame) -> None:
        for problem, count in (
            specs_df.dropna(subset="problem").groupBy("problem").count().collect()
        ):
            log.warning(
                "skipped %d specification(s) because %s; see %s/profile_specs",
                count,
                problem,
                output_folder.path,
            )

    def compute_profiles() -> DataFrame:
        specs_df = profile_specs.read_specs(
            parse_control_records(control_lines_df, ["profile"]), tables
        )
        specs_df = ReplaceTable(output_folder / "profile_specs").store(specs_df)
        result_df, _ = run_concurrently(
            spark,
            lambda: profile_specs.profile_from_specs(specs_df, tables),
            lambda: log_skipped_specs(specs_df),
        )
        return materialized(result_df)

    profiles_df, history_table = run_concurrently(
        spark,
        compute_profiles,
        lambda: get_or_create_table(history_df, output_folder / "snapshot_history"),
    )
    snapshots_df = materialized(
        profile_specs.build_next_snapshots(profiles_df, history_table.read(), side)
    )
    append_rows(history_table, snapshots_df, SCHEMAS["snapshot_history"])
    metrics = map_concat(
        create_map(lit("FILTER_CNT"), col("filter_cnt").cast(METRIC_TYPE)), "metrics"
    )
    metadata_columns = [
        "line_id",
        "program_name",
        "table_name",
        "stat_dt",
        "seq",
        "all_cnt",
    ]
    return snapshots_df.select(
        *metadata_columns, explode(metrics).alias("metric", "metric_value")
    )


def profile_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "slip_extracts",
    column: str = "stat_dt",
    distinct: tuple[str, ...] = ("slip_no", "member_no"),
    sums: tuple[str, ...] = ("sales_amount", "purchase_count"),
) -> DataFrame:
    """Profile a table for each value of its period column, without recording a snapshot."""
    df = read_input(spark, data_dir, table)
    return profiles.profile_table(
        df, named(column), distinct, {name: exact(df, name) for name in sums}
    )


def profile_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first: str = FIRST_BUSINESS_DATE,
    last: str = LAST_BUSINESS_DATE,
) -> DataFrame:
    """Backfill the daily bill line profiles for a date range in a single scan."""
    bill_lines_df = read_input(spark, data_dir, "bill_lines")
    daily_df = profiles.profile_days(
        bill_lines_df,
        "due_date",
        first,
        last,
        ["bill_no", "member_no"],
        ["amount", "paid"],
    )
    metrics = {name: col(name) for name in profiles.get_metric_names(daily_df)}
    snapshot_columns = {
        "table_name": lit("bill_lines"),
        "stats_json": profiles.build_profile_json(lit("due_date"), metrics),
        "created_at": timestamp_ntz_literal(business_clock()),
        "seq": lit(snapshots.FIRST_SEQ).cast("long"),
    }
    table = AppendTable(resolve_output_folder(spark, out_dir) / "daily_profiles")
    return _append_versions(table, daily_df.withColumns(snapshot_columns)).select(
        *daily_df.columns
    )


def scan_period(
    spark: SparkSession,
    data_dir: str,
    table: str = "",
    column: str = "",
    period: str = "",
) -> DataFrame:
    """Read one day or month of a table. By default, list the row IDs matched by the ``PERIOD_SCANS`` spot checks."""
    if table or column or period:
        return periods.scan_period(read_input(spark, data_dir, table), column, period)
    return union_all(
        periods.scan_period(read_input(spark, data_dir, table), column, period).select(
            lit(table).alias("table_name"),
            lit(column).alias("period_column"),
            lit(period).alias("period_value"),
            col(id_column).alias("row_id"),
        )
        for table, column, period, id_column in PERIOD_SCANS
    )


def read_snapshot_metrics(
    spark: SparkSession, data_dir: str, metrics: Mapping = LISTED_METRICS
) -> DataFrame:
    """List all snapshots by table and version, with their filter and a column for each named metric."""
    listing_df = snapshots.read_snapshot_metrics(
        snapshots.number_snapshots(_read_snapshot_history(spark, data_dir)), metrics
    )
    return listing_df.select(
        "listing_no", *listing_df.drop("listing_no", "stats_json", "created_at").columns
    )


def next_snapshot_seq(
    spark: SparkSession, data_dir: str, stat_dt: str = LAST_BUSINESS_DATE
) -> DataFrame:
    """Compute each table's next ``seq`` for ``stat_dt`` and every date in its history, and count collisions."""
    history_df = _read_snapshot_history(spark, data_dir)
    return snapshots.get_next_snapshot_seq(
        history_df, history_df.withColumn("stat_dt", day(stat_dt))
    )


def reconcile_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the latest source and target snapshots, metric by metric."""
    comparison_df = snapshots.reconcile_snapshots(
        snapshots.get_latest_snapshot_pairs(_read_snapshot_history(spark, data_dir))
    )
    return ReplaceTable(
        resolve_output_folder(spark, out_dir) / "snapshot_reconciliation"
    ).store(comparison_df)


def snapshot_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics that changed between successive versions of a snapshot."""
    return snapshots.diff_snapshot_versions(_read_snapshot_history(spark, data_dir))


def snapshot_count_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose row count is far from the table's median, e.g. after an empty or duplicate load."""
    return snapshots.find_row_count_outliers(_read_snapshot_history(spark, data_dir))


def migration_signoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine each table's migration sign-off status from its schema, snapshots and latest load."""
    catalog_df, history_df, calls_df = read_inputs(
        spark, data_dir, "column_catalog", "snapshot_history", "step_calls"
    )
    return signoff.build_migration_signoff(
        catalog_df, history_df, aggregate_run_outcomes(calls_df)
    )


def _read_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "snapshot_history")
