"""Schema-agnostic checks for a configured list of tables: sampling and per-period validation snapshots."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    create_map,
    explode,
    isnotnull,
    lit,
    map_concat,
    map_from_entries,
    map_keys,
    max_by,
    struct,
    to_json,
    transform_keys,
    when,
)
from pyspark.sql.types import NumericType

from tallyhouse.functions.stats_json import (
    METRIC_TYPE,
    has_key,
    get_number,
    get_number_map,
    parse_object,
    get_string,
)
from tallyhouse.functions.times import format_compact_month
from tallyhouse.operators import profiles
from tallyhouse.operators.changes import union_all
from tallyhouse.operators.snapshots import SIDES
from tallyhouse.sources.periods import PERIOD_TYPES, PERIODS, period_start

SNAPSHOT_KEY = ["table_name", "period_column", "stat_dt"]

# Compare stored sums at a scale that should cover any column. Only the output is rounded to two decimals.
_COMPARISON_TYPE = "decimal(38,12)"

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def inspect_table(df: DataFrame, sample_size: int) -> DataFrame:
    """Return one row with a table's row and column counts and a sample of its rows as a JSON array.

    Sampling opens only as many files as it needs.
    """
    sample = [
        row[0]
        for row in df.limit(sample_size)
        .select(to_json(struct("*"), _LOSSLESS_JSON_OPTIONS))
        .collect()
    ]
    return df.agg(
        count("*").alias("total_rows"),
        lit(len(df.columns)).cast("long").alias("column_count"),
        lit(len(sample)).cast("long").alias("sample_rows"),
        lit(f"[{','.join(sample)}]").alias("sample_json"),
    )


@dataclass(frozen=True)
class TableSpec:
    """Snapshot settings for a table: its period column, ``period`` granularity (day or month) and columns to sum."""

    table_name: str
    period_column: str
    period: str = "day"
    sums: tuple[str, ...] = ()

    def problem(self, df: DataFrame | None) -> str | None:
        """Return this spec's validation error for ``df``, or None if it is valid. Pass None for a missing table."""
        if df is None:
            return "the table is unknown"
        column_types = {field.name: field.dataType for field in df.schema}
        if self.period not in PERIODS:
            return "the period is neither day nor month"
        if not isinstance(column_types.get(self.period_column), PERIOD_TYPES):
            return "the period column is missing or no date, time or text"
        if not all(
            isinstance(column_types.get(name), NumericType) for name in self.sums
        ):
            return "a summed column is missing or not numeric"
        return None


def build_period_snapshots(
    spec: TableSpec, source_df: DataFrame, target_df: DataFrame, seq: int
) -> DataFrame:
    """Build a validation summary row per ``side`` for every period in either table, aggregating each table once.

    The JSON uses the flat layout for exactly one sum and the nested layout otherwise.
    """
    sum_aliases = {
        name: f"sum_{index}" for index, name in enumerate(dict.fromkeys(spec.sums))
    }
    period_totals = union_all(
        df.groupBy(
            period_start(df, spec.period_column, spec.period).alias("stat_dt")
        ).agg(
            lit(side).alias("side"),
            struct(
                count("*").alias("rows"),
                *(
                    F.sum(profiles.exact(df, name)).alias(alias)
                    for name, alias in sum_aliases.items()
                ),
            ).alias("totals"),
        )
        for side, df in zip(SIDES, (source_df, target_df), strict=True)
    )
    # After aggregation there are at most two rows per calendar day, so the window partitions are small.
    summary = (
        period_totals.groupBy("stat_dt")
        .agg(map_from_entries(collect_list(struct("side", "totals"))).alias("sides"))
        .withColumn("side", explode(lit(list(SIDES))))
        .withColumn("totals", col("sides")[col("side")])
        .withColumns(
            {
                "filtered_count": coalesce("totals.rows", lit(0)),
                "table_name": lit(spec.table_name),
            }
        )
        .withColumn(
            "row_count", F.sum("filtered_count").over(Window.partitionBy("side"))
        )
        .filter(isnotnull("stat_dt"))
    )
    stat_dt = col("stat_dt")
    sums = {name: col("totals")[alias] for name, alias in sum_aliases.items()}
    filter_value = (
        format_compact_month(stat_dt)
        if spec.period == "month"
        else stat_dt.cast("string")
    )
    sum_fields = (
        {"filtered_sum": sums[spec.sums[0]]} if len(sums) == 1 else {"metrics": sums}
    )
    stats_json = profiles.build_summary_json(
        spec.period_column, filter_value, **sum_fields
    )
    return profiles.assemble_snapshot(summary, stat_dt, seq, stats_json, "side")


def parse_snapshots(summary: DataFrame) -> DataFrame:
    """Parse validation summary JSON into ``period_column``, ``layout`` and a ``metrics`` map.

    Rows with malformed JSON have only the ``row_count`` metric.
    """
    stats = col("stats")

    def extract_metric(key: str) -> Column:
        return when(
            has_key(stats, key),
            create_map(lit(key), get_number(stats, key, _COMPARISON_TYPE)),
        )

    reserved_keys = ("row_count", "filtered_count", "filtered_sum")
    nested_metrics = get_number_map(stats, "metrics", _COMPARISON_TYPE)
    renamed_metrics = transform_keys(
        nested_metrics,
        lambda key, _: concat_ws(".", when(key.isin(*reserved_keys), "metrics"), key),
    )
    row_count_metric = create_map(
        lit("row_count"), col("row_count").cast(_COMPARISON_TYPE)
    )
    metric_maps = [
        row_count_metric,
        *map(extract_metric, reserved_keys[1:]),
        renamed_metrics,
    ]
    derived_columns = {
        "period_column": get_string(stats, "filter_type"),
        "layout": when(has_key(stats, "filtered_sum"), "flat").when(
            nested_metrics.isNotNull(), "nested"
        ),
        "metrics": map_concat(
            *(coalesce(metric_map, create_map()) for metric_map in metric_maps)
        ),
    }
    parsed_stats = parse_object(
        col("filter_stats_json"), ("filter_type", *reserved_keys[1:]), "metrics"
    )
    return (
        summary.withColumn("stats", parsed_stats)
        .withColumns(derived_columns)
        .drop("stats", "filter_stats_json", "row_count")
    )


def compare_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Compare the latest source and target snapshots from ``parse_snapshots``, metric by metric."""
    version = struct("seq", "created_at")
    latest_metrics = (
        max_by("metrics", when(col("side") == side, version)).alias(side)
        for side in SIDES
    )
    metric_names = (coalesce(map_keys(side), array()) for side in SIDES)
    source_value, target_value = (col(side)[col("metric")] for side in SIDES)
    return (
        snapshots.groupBy(*SNAPSHOT_KEY)
        .agg(*latest_metrics)
        .withColumn("metric", explode(array_union(*metric_names)))
        .select(
            *SNAPSHOT_KEY,
            "metric",
            source_value.cast(METRIC_TYPE).alias("source_value"),
            target_value.cast(METRIC_TYPE).alias("target_value"),
            (target_value - source_value).cast(METRIC_TYPE).alias("difference"),
            when(source_value.eqNullSafe(target_value), "match")
            .otherwise("mismatch")
            .alias("status"),
        )
    )
