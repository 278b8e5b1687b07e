"""Table profiling for validation snapshots: row counts, exact distinct counts and exact sums."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import DecimalType, IntegralType

from tallyhouse.functions.stats_json import stats_to_json
from tallyhouse.functions.text import named
from tallyhouse.functions.times import day, format_compact_date
from tallyhouse.operators.skew import total_count

INEXACT_SCALE = 18


def validation_summary(
    rows: DataFrame,
    tables: Mapping[str, Column],
    in_period: Column,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Compute each table's total ``row_count``, and its ``filtered_count`` and sums within a period.

    ``tables`` maps each table name to the predicate that selects its rows. All tables are aggregated in one
    scan, and each gets an output row even if the table or the period is empty.
    """
    table_stats = [
        struct(
            lit(name).alias("table_name"),
            count_if(in_table).alias("row_count"),
            count_if(in_table & in_period).alias("filtered_count"),
            *(
                F.sum(when(in_table & in_period, value)).alias(label)
                for label, value in sums.items()
            ),
        )
        for name, in_table in tables.items()
    ]
    return rows.agg(array(*table_stats).alias("tables")).select(inline("tables"))


def build_flat_json(filter_type: str, filter_value: str) -> Column:
    """Snapshot JSON for a ``validation_summary`` with one sum, called ``filtered_sum``."""
    return build_summary_json(
        filter_type, filter_value, filtered_sum=col("filtered_sum")
    )


def build_nested_json(
    filter_type: str, filter_value: str, labels: Iterable[str]
) -> Column:
    """Snapshot JSON for a ``validation_summary`` with labelled sums."""
    return build_summary_json(
        filter_type, filter_value, metrics={label: named(label) for label in labels}
    )


def build_summary_json(filter_type: str, filter_value: Column | str, **sums) -> Column:
    """Build snapshot JSON from the fields common to the flat and nested layouts, followed by ``sums``."""
    filter_fields = {"filter_type": lit(filter_type), filter_type: lit(filter_value)}
    return stats_to_json(
        {**filter_fields, "filtered_count": col("filtered_count"), **sums}
    )


def build_profile_json(
    filter_type: Column, metrics: Column | Mapping[str, Column]
) -> Column:
    """Build snapshot JSON for a profile with ``stat_dt`` and ``filter_cnt`` columns."""
    return stats_to_json(
        {
            "FILTER_TYPE": filter_type,
            "FILTER_VALUE": format_compact_date(col("stat_dt")),
            "FILTER_CNT": col("filter_cnt"),
            "METRICS_CNT": metrics,
        }
    )


def assemble_snapshot(
    summary: DataFrame,
    stat_dt: Column,
    seq: int,
    stats_json: Column,
    *extra_columns: str,
) -> DataFrame:
    """Build rows for the validation summary table, with a creation timestamp and any ``extra_columns``."""
    return summary.select(
        "table_name",
        stat_dt.alias("stat_dt"),
        lit(seq).cast("long").alias("seq"),
        "row_count",
        stats_json.alias("filter_stats_json"),
        current_timestamp().alias("created_at"),
        *extra_columns,
    )


def exact(rows: DataFrame, name: str) -> Column:
    """Cast a numeric column to a 38-digit decimal for lossless sums, keeping its scale with a minimum of two.

    Floating-point and string columns use ``INEXACT_SCALE``, so that their sums do not depend on row order.
    """
    data_type = rows.select(named(name)).schema[0].dataType
    scale = (
        data_type.scale
        if isinstance(data_type, DecimalType)
        else 0 if isinstance(data_type, IntegralType) else INEXACT_SCALE
    )
    return named(name).cast(DecimalType(38, max(scale, 2)))


def profile_table(
    rows: DataFrame,
    stat_dt: Column,
    distinct: Sequence[str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Compute ``filter_cnt`` and the ``distinct_<column>`` and ``sum_<column>`` metrics for each day with data.

    Distinct values are distributed across tasks before counting, so a high-volume day does not cause skew.
    """
    return rows.groupBy(stat_dt.alias("stat_dt")).agg(
        count("*").alias("filter_cnt"),
        *(count_distinct(named(name)).alias(f"distinct_{name}") for name in distinct),
        *(F.sum(value).alias(f"sum_{name}") for name, value in sums.items()),
    )


def get_metric_names(profile: DataFrame) -> list[str]:
    return [name for name in profile.columns if name.startswith(("distinct_", "sum_"))]


def profile_days(
    rows: DataFrame,
    date_column: str,
    start_date: date | str,
    end_date: date | str,
    distinct: Sequence[str],
    sums: Sequence[str],
) -> DataFrame:
    """Profile every day in an inclusive range, including empty days, with the total row count as ``all_cnt``."""
    if date.fromisoformat(str(start_date)) > date.fromisoformat(str(end_date)):
        raise ValueError(
            f"the range starts on {start_date}, after its end on {end_date}"
        )
    in_range_df = rows.filter(
        named(date_column).between(day(start_date), day(end_date))
    )
    daily_profiles = profile_table(
        in_range_df, named(date_column), distinct, {name: named(name) for name in sums}
    )
    date_spine = rows.sparkSession.range(1).select(
        explode(sequence(day(start_date), day(end_date))).alias("stat_dt")
    )
    count_columns = ["filter_cnt", *(f"distinct_{name}" for name in distinct)]
    return (
        date_spine.withColumn("all_cnt", total_count(rows))
        .join(daily_profiles, "stat_dt", "left")
        .withColumns({name: coalesce(named(name), lit(0)) for name in count_columns})
    )
