"""Table profiling driven by a manually maintained list of specs.

The specs stay in a DataFrame. The query plan has one scan per distinct combination of table and filter
columns, so running the same profile for a thousand dates takes a single scan.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    create_map,
    flatten,
    isnull,
    lit,
    map_concat,
    map_from_arrays,
    nullif,
    size,
    transform,
    when,
)
from pyspark.sql.types import DataType, DateType, NumericType

from tallyhouse.functions.aggregates import aggregate_columns
from tallyhouse.functions.stats_json import METRIC_TYPE
from tallyhouse.functions.text import named, is_flag_enabled
from tallyhouse.functions.times import (
    business_clock,
    parse_compact_date,
    day,
    timestamp_ntz_literal,
)
from tallyhouse.operators.changes import literal_table, union_all
from tallyhouse.operators.control_lists import field
from tallyhouse.operators.profiles import (
    exact,
    get_metric_names,
    build_profile_json,
    profile_table,
)
from tallyhouse.operators.skew import (
    range_bucket_id,
    skew_safe_join,
    total_count,
    with_row_number,
)
from tallyhouse.operators.snapshots import DAY_KEY, with_next_seq

_PERIOD_KEY = ["table_name", "filter_columns", "period_day"]
_MEASUREMENT_SCHEMA = f"""table_name string, filter_columns array<string>, period_day date, filter_cnt bigint,
    measured map<string,{METRIC_TYPE}>"""


def read_specs(records: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Parse the enabled specs from control records, reporting any validation error in ``problem``."""

    def parse_column_list(flag_field: str, prefix: str) -> Column:
        column_names = array_distinct(
            array_remove(array(field(f"{prefix}1"), field(f"{prefix}2")), "")
        )
        return when(is_flag_enabled(field(flag_field)), column_names).otherwise(array())

    def has_invalid_columns(list_column: str, expected_type: type[DataType]) -> Column:
        columns_per_table = [
            array(
                *(
                    lit(column.name)
                    for column in df.schema
                    if isinstance(column.dataType, expected_type)
                )
            )
            for df in tables.values()
        ]
        valid_columns = map_from_arrays(lit(list(tables)), array(*columns_per_table))[
            col("table_name")
        ]
        return size(array_except(list_column, valid_columns)) > 0

    specs = records.filter(is_flag_enabled(field("v_use_yn"))).select(
        "line_id",
        field("v_program_name").alias("program_name"),
        field("v_table_name").alias("table_name"),
        parse_compact_date(field("v_stat_dt")).alias("stat_dt"),
        parse_column_list("v_filter_yn", "v_filter_col").alias("filter_columns"),
        parse_column_list("v_metric_cnt_yn", "v_cnt_col").alias("count_columns"),
        parse_column_list("v_metric_sum_yn", "v_sum_col").alias("sum_columns"),
    )
    validation_error = (
        when(isnull("stat_dt"), "the date is not a real yyyyMMdd")
        .when(~col("table_name").isin(*tables), "the table is unknown")
        .when(
            has_invalid_columns("filter_columns", DateType),
            "a filter column is missing or not a date",
        )
        .when(
            has_invalid_columns("count_columns", DataType),
            "a counted column is missing",
        )
        .when(
            has_invalid_columns("sum_columns", NumericType),
            "a summed column is missing or not numeric",
        )
    )
    return specs.withColumn("problem", validation_error)


def profile_from_specs(specs: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``all_cnt``, ``filter_cnt`` and the ``metrics`` map for each valid spec."""
    period_day = when(size("filter_columns") > 0, col("stat_dt"))
    valid_specs = specs.filter(isnull("problem")).withColumn("period_day", period_day)
    scans = _plan_scans(valid_specs)
    scan_results = [
        _compute_scan_metrics(tables[scan.table_name], scan) for scan in scans
    ]
    metrics_df = (
        union_all(scan_results)
        if scan_results
        else literal_table(specs.sparkSession, [], _MEASUREMENT_SCHEMA)
    )

    all_cnt = lit(None).cast("long")
    for name in sorted({scan.table_name for scan in scans}):
        all_cnt = when(col("table_name") == name, total_count(tables[name])).otherwise(
            all_cnt
        )

    return skew_safe_join(valid_specs, metrics_df, _PERIOD_KEY, "left").select(
        "line_id",
        "program_name",
        "table_name",
        "stat_dt",
        "filter_columns",
        all_cnt.alias("all_cnt"),
        coalesce("filter_cnt", lit(0)).alias("filter_cnt"),
        map_concat(
            _select_requested_metrics("count_columns", "distinct_", 0),
            _select_requested_metrics("sum_columns", "sum_"),
        ).alias("metrics"),
    )


def _plan_scans(specs: DataFrame) -> list[Row]:
    """Collect the requested dates and columns for each table and filter.

    The collected result is bounded by the table schemas and the date range, not the number of specs.
    """
    requested_columns = aggregate_columns(
        lambda name: array_distinct(flatten(collect_set(name))),
        ["count_columns", "sum_columns"],
    )
    days = collect_set("period_day").alias("days")
    return (
        specs.groupBy("table_name", "filter_columns")
        .agg(days, *requested_columns)
        .collect()
    )


def _compute_scan_metrics(df: DataFrame, scan: Row) -> DataFrame:
    """Compute the metrics for one scan as ``_MEASUREMENT_SCHEMA`` rows.

    An unfiltered scan yields a single row with a null ``period_day``.
    """
    period_day = lit(None).cast("date")
    if scan.filter_columns:
        period_day = named(scan.filter_columns[0])
        df = df.filter(period_day.isin(*map(day, scan.days)))
        for filter_column in scan.filter_columns[1:]:
            df = df.filter(named(filter_column) == period_day)
    sums = {name: exact(df, name) for name in scan.sum_columns}
    profile = profile_table(df, period_day, scan.count_columns, sums)
    metrics = [
        expr
        for name in get_metric_names(profile)
        for expr in (lit(name), named(name).cast(METRIC_TYPE))
    ]
    return profile.select(
        lit(scan.table_name).alias("table_name"),
        lit(scan.filter_columns).cast("array<string>").alias("filter_columns"),
        col("stat_dt").alias("period_day"),
        "filter_cnt",
        create_map(*metrics).alias("measured"),
    )


def _select_requested_metrics(
    list_column: str, prefix: str, default: int | None = None
) -> Column:
    """Build a map of the ``prefix`` metrics a spec requests in ``list_column``, filling nulls with ``default``."""
    names = transform(list_column, lambda name: concat(lit(prefix), name))
    values = transform(
        names, lambda name: coalesce(col("measured")[name], lit(default))
    )
    return map_from_arrays(names, values)


def build_next_snapshots(
    profiles: DataFrame, history: DataFrame, side: str
) -> DataFrame:
    """Add the columns needed to append profiles to the snapshot history as new versions, in ``line_id`` order."""
    line_ordering = (["line_id"], range_bucket_id(profiles, ["line_id"]))
    numbered_profiles = with_row_number(
        with_row_number(profiles, "version_no", DAY_KEY, *line_ordering),
        "new_no",
        [],
        *line_ordering,
    )
    max_snapshot_id = history.agg(coalesce(F.max("snapshot_id"), lit(0))).scalar()
    return with_next_seq(
        numbered_profiles, history.filter(col("side") == side)
    ).withColumns(
        {
            "side": lit(side),
            "snapshot_id": max_snapshot_id + col("new_no"),
            "seq": col("seq") + col("version_no") - 1,
            "stats_json": build_profile_json(
                nullif(array_join("filter_columns", ","), lit("")), col("metrics")
            ),
            "created_at": timestamp_ntz_literal(business_clock()),
        }
    )
