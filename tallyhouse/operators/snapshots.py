"""Query the validation snapshot history: versioning, diffs and outlier detection."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    count_distinct,
    create_map,
    explode_outer,
    isnotnull,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    map_keys,
    max_by,
    struct,
    try_subtract,
    when,
)

from tallyhouse.functions.stats_json import (
    METRIC_TYPE,
    has_key,
    get_nested_number,
    get_number,
    get_number_map,
    parse_stats,
    get_string,
    get_integer,
)
from tallyhouse.operators.skew import (
    range_bucket_id,
    skew_safe_join,
    with_row_number,
    with_preceding_aggregates,
)

SIDES = ("source", "target")
FIRST_SEQ = 1
DAY_KEY = ["table_name", "stat_dt"]
VERSION_KEY = ["side", *DAY_KEY]
_VERSION_ORDER = ["seq", "snapshot_id"]
_CONTENT_COLUMNS = ["all_cnt", "stats_json"]


def number_snapshots(history: DataFrame) -> DataFrame:
    """Add ``listing_no``, a global 1-based row number ordered by table and version."""
    order_by = ["table_name", *_VERSION_ORDER]
    return with_row_number(
        history, "listing_no", [], order_by, range_bucket_id(history, order_by)
    )


def read_snapshot_metrics(history: DataFrame, metrics: Mapping[str, str]) -> DataFrame:
    """Extract the filter fields and the requested metrics from each snapshot's JSON into columns."""
    stats = col("stats")
    filter_columns = {
        "filter_column": get_string(stats, "FILTER_TYPE"),
        "filter_value": get_string(stats, "FILTER_VALUE"),
        "filter_cnt": get_integer(stats, "FILTER_CNT"),
    }
    return (
        history.withColumn("stats", parse_stats(col("stats_json")))
        .withColumns(
            filter_columns
            | {
                name: get_nested_number(stats, "METRICS_CNT", key)
                for name, key in metrics.items()
            }
        )
        .drop("stats")
    )


def _next_seq() -> Column:
    return coalesce(F.max("seq") + 1, lit(FIRST_SEQ))


def get_next_snapshot_seq(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the next sequence number and write conflict count for each stored or requested side, table and date."""
    return (
        history.select(*VERSION_KEY, "seq")
        .unionByName(requests.select(*VERSION_KEY), allowMissingColumns=True)
        .groupBy(*VERSION_KEY)
        .agg(
            _next_seq().alias("next_seq"),
            F.count("seq").alias("snapshot_count"),
            (F.count("seq") - count_distinct("seq")).alias("clashes"),
        )
    )


def with_next_seq(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Add the next ``seq`` for each row's table and date, based on a single system's history."""
    next_versions = history.groupBy(*DAY_KEY).agg(_next_seq().alias("seq"))
    return skew_safe_join(rows, next_versions, DAY_KEY, "left").fillna(
        FIRST_SEQ, ["seq"]
    )


def _explode_metric_pairs(rows: DataFrame, left: str, right: str) -> DataFrame:
    """Convert two snapshot columns to metric maps and explode to one row per ``metric`` found in either."""

    def build_metric_map(name: str) -> Column:
        stats = col(f"{name}_stats")
        empty_map = create_map()
        total_count = create_map(lit("ALL_CNT"), col(name)["all_cnt"].cast(METRIC_TYPE))
        filter_count = when(
            has_key(stats, "FILTER_CNT"),
            create_map(lit("FILTER_CNT"), get_number(stats, "FILTER_CNT")),
        )
        column_metrics = map_filter(
            get_number_map(stats, "METRICS_CNT"),
            lambda key, _: key.startswith("distinct_") | key.startswith("sum_"),
        )
        parts = (when(isnotnull(name), total_count), filter_count, column_metrics)
        return map_concat(*(coalesce(part, empty_map) for part in parts))

    return (
        rows.withColumns(
            {
                f"{name}_stats": parse_stats(col(name)["stats_json"])
                for name in (left, right)
            }
        )
        .withColumns({name: build_metric_map(name) for name in (left, right)})
        .withColumn(
            "metric", explode_outer(array_union(map_keys(left), map_keys(right)))
        )
    )


def get_latest_snapshot_pairs(history: DataFrame) -> DataFrame:
    """Return the latest ``source`` and ``target`` snapshot contents per table and date; a missing side is null."""
    latest_per_side = [
        max_by(
            struct(*_CONTENT_COLUMNS),
            when(col("side") == side, struct(*_VERSION_ORDER)),
        ).alias(side)
        for side in SIDES
    ]
    return (
        history.filter(col("side").isin(*SIDES)).groupBy(*DAY_KEY).agg(*latest_per_side)
    )


def reconcile_snapshots(pairs: DataFrame) -> DataFrame:
    """Compare source and target values for each metric in the output of ``get_latest_snapshot_pairs``."""
    metric = col("metric")
    source, target = (col(side)[metric] for side in SIDES)
    status = (
        when(~map_contains_key("target", metric), "source_only")
        .when(~map_contains_key("source", metric), "target_only")
        .when(source.eqNullSafe(target), "match")
        .otherwise("mismatch")
    )
    return _explode_metric_pairs(pairs, *SIDES).select(
        *DAY_KEY,
        metric,
        source.alias("source_value"),
        target.alias("target_value"),
        try_subtract(target, source).alias("difference"),
        status.alias("status"),
    )


def diff_snapshot_versions(history: DataFrame) -> DataFrame:
    """Return the metrics that changed between each snapshot and its previous version."""
    with_previous = with_preceding_aggregates(
        history,
        VERSION_KEY,
        _VERSION_ORDER,
        range_bucket_id(history, [*VERSION_KEY, *_VERSION_ORDER]),
        old=(F.max, struct(*_VERSION_ORDER, *_CONTENT_COLUMNS)),
    )
    version_pairs = with_previous.withColumns(
        {"new": struct(*_CONTENT_COLUMNS), "previous_id": col("old.snapshot_id")}
    )
    changed_pairs = version_pairs.filter(
        col("old").dropFields(*_VERSION_ORDER) != col("new")
    )
    value_columns = [
        col(name)[col("metric")].alias(f"{name}_value") for name in ("old", "new")
    ]
    return (
        _explode_metric_pairs(changed_pairs, "old", "new")
        .select(
            "snapshot_id", "previous_id", *VERSION_KEY, "seq", "metric", *value_columns
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def find_row_count_outliers(
    history: DataFrame, min_days: int = 7, tolerance: float = 0.5
) -> DataFrame:
    """Find dates whose row count deviates from the table's median by more than the relative ``tolerance``.

    Each series has one row per calendar day, so its window partition is small enough for an exact median.
    """
    daily_counts = (
        history.groupBy(*VERSION_KEY)
        .agg(max_by("stats_json", struct(*_VERSION_ORDER)).alias("stats_json"))
        .withColumn("stats", parse_stats(col("stats_json")))
        .select(
            *VERSION_KEY, get_integer(col("stats"), "FILTER_CNT").alias("filter_cnt")
        )
    )
    series_window = Window.partitionBy("side", "table_name")
    count = col("filter_cnt")
    median = col("usual_cnt")
    direction = when(count < median * (1 - tolerance), "low").when(
        count > median * (1 + tolerance), "high"
    )
    return (
        daily_counts.withColumns(
            {
                "usual_cnt": F.median(count).over(series_window),
                "days": F.count(count).over(series_window),
            }
        )
        .filter((col("days") >= min_days) & direction.isNotNull())
        .select(*VERSION_KEY, count, median, direction.alias("direction"))
    )
