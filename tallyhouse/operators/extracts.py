"""Reconcile table extracts from the source and target systems."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_distinct,
    date_diff,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tallyhouse.functions.stats_json import METRIC_TYPE
from tallyhouse.functions.text import named, trim_whitespace
from tallyhouse.functions.times import SECONDS_PER_DAY
from tallyhouse.operators.skew import skew_safe_join, top_n_per_group
from tallyhouse.operators.snapshots import SIDES
from tallyhouse.session import get_shuffle_partitions

COPIES_PER_CHUNK = 100_000

# Hangul Jamo and combining marks, produced by Unicode decomposition of Korean syllables and accented letters.
_COMBINING = r"[\x{1100}-\x{11FF}\x{0300}-\x{036F}]"


def _is_side(side: str) -> Column:
    return col("side") == side


def _filter_valid_sides(rows: DataFrame) -> DataFrame:
    return rows.filter(col("side").isin(*SIDES))


def compare_extracts(
    source: DataFrame, target: DataFrame, exclude: Sequence[str] = ()
) -> DataFrame:
    """Return the symmetric difference of two extracts: one row per unmatched occurrence, tagged with its ``side``.

    A single signed count covers both directions. Rows are compared by value, never by hash. Apart from those in
    ``exclude``, both extracts must have the same columns, in any order.
    """
    if unknown_columns := set(exclude) - {*source.columns, *target.columns}:
        raise ValueError(f"cannot exclude unknown columns: {sorted(unknown_columns)}")
    if unmatched_columns := set(source.columns).symmetric_difference(
        target.columns
    ) - set(exclude):
        raise ValueError(
            f"only one extract has the columns {sorted(unmatched_columns)}; exclude them to compare the rest"
        )
    compare_columns = [named(name) for name in source.columns if name not in exclude]
    count_diff = col("_surplus")
    mismatches = (
        source.select(*compare_columns, lit(1).alias("_surplus"))
        .union(target.select(*compare_columns, lit(-1)))
        .groupBy(*compare_columns)
        .agg(F.sum(count_diff).alias("_surplus"))
        .filter(count_diff != 0)
    )
    side = when(count_diff > 0, "source").otherwise("target")
    return _replicate_rows(mismatches, F.abs(count_diff)).select(
        side.alias("side"), *compare_columns
    )


def _replicate_rows(rows: DataFrame, num_copies: Column) -> DataFrame:
    """Replicate rows in chunks, repartitioning the chunks to avoid skew when one row has many copies."""
    remaining = explode(sequence(num_copies, lit(1), lit(-COPIES_PER_CHUNK)))
    chunks = rows.withColumn("_remaining", remaining)
    repartitioned_chunks = chunks.repartition(get_shuffle_partitions(rows.sparkSession))
    return repartitioned_chunks.withColumn(
        "_copy", explode(sequence(lit(1), least("_remaining", lit(COPIES_PER_CHUNK))))
    )


def find_mismatched_keys(
    rows: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the keys that do not have a single identical row on both sides, ignoring exact duplicates.

    ``source`` and ``target`` hold the two rows; if they cannot be paired, ``problem`` gives the reason.
    A side has one distinct row if and only if its min and max are equal, so the check needs only one shuffle.
    """
    row_struct = struct(*map(named, columns))
    min_max_aggs = [
        agg_func(when(_is_side(side), row_struct)).alias(side + suffix)
        for side in SIDES
        for agg_func, suffix in ((F.min, ""), (F.max, "_greatest"))
    ]
    has_conflict = (col("source") != col("source_greatest")) | (
        col("target") != col("target_greatest")
    )
    problem = (
        when(isnull("target"), "source_only")
        .when(isnull("source"), "target_only")
        .when(has_conflict, "conflicting_rows")
    )
    return (
        _filter_valid_sides(rows)
        .groupBy(key)
        .agg(*min_max_aggs)
        .select(key, *SIDES, problem.alias("problem"))
        .filter(isnotnull("problem") | (col("source") != col("target")))
    )


def find_column_diffs(mismatches: DataFrame, key: str) -> DataFrame:
    """Return each differing column, with both values as strings, for paired rows from ``find_mismatched_keys``."""
    value_structs = [
        struct(
            lit(name).alias("column_name"),
            *(col(side)[name].cast("string").alias(f"{side}_value") for side in SIDES),
        )
        for name in mismatches.schema["source"].dataType.names
    ]
    value_pairs = mismatches.filter(isnull("problem")).select(
        key, inline(array(*value_structs))
    )
    return value_pairs.filter(~col("source_value").eqNullSafe(col("target_value")))


def count_diff_causes(mismatches: DataFrame, key: str) -> DataFrame:
    """Count differences by column and first matching cause for paired rows from ``find_mismatched_keys``."""
    causes = [
        struct(
            lit(field.name).alias("column_name"),
            _classify_diff(
                *(col(side)[field.name] for side in SIDES), field.dataType
            ).alias("cause"),
        )
        for field in mismatches.schema["source"].dataType
    ]
    diffs = (
        mismatches.filter(isnull("problem"))
        .select(key, inline(array(*causes)))
        .filter(isnotnull("cause"))
    )
    return diffs.groupBy("column_name", "cause").agg(
        F.count("*").alias("changed_values"), F.min(key).alias(f"first_{key}")
    )


def _classify_diff(source: Column, target: Column, kind: DataType) -> Column:
    """Return the cause of the difference between two values of data type ``kind``, or null if they are equal."""
    cause = when(source.eqNullSafe(target), None).when(
        concat_ws("", source, target) == "", "null_or_empty"
    )
    cause = cause.when(target.isNull(), "lost").when(source.isNull(), "filled_in")
    match kind:
        case StringType():
            rules = {
                "padding": trim_whitespace(source) == trim_whitespace(target),
                "cut_off": source.startswith(target),
                "decomposed": target.rlike(_COMBINING) & ~source.rlike(_COMBINING),
            }
        case NumericType():
            before, after = (
                value.try_cast("decimal(37,10)") for value in (source, target)
            )
            rules = {
                "sign_flip": before == -after,
                "rounding": _is_rounded(before, after),
            }
        case DateType():
            rules = {"date_shift": F.abs(date_diff(target, source)) == 1}
        case TimestampType() | TimestampNTZType():
            diff_seconds = F.abs((target - source).cast("decimal(18,6)"))
            rules = {
                "rounding": diff_seconds < 1,
                "zone_shift": (diff_seconds % 900 == 0)
                & (diff_seconds <= SECONDS_PER_DAY),
            }
        case _:
            rules = {}
    for name, condition in rules.items():
        cause = cause.when(condition, name)
    return cause.otherwise("other")


def _is_rounded(before: Column, after: Column) -> Column:
    """Check whether a number was rounded or truncated to a multiple of a power of ten, up to a million.

    Zero is a multiple of every power of ten, so it only counts as rounded when the difference is below 1,000.
    """
    error = F.abs(before - after)
    units = [Decimal(10) ** power for power in range(-9, 7)]
    return reduce(or_, ((after % unit == 0) & (error < unit) for unit in units)) & (
        (after != 0) | (error < 1000)
    )


def compare_totals(rows: DataFrame, group_column: str, amount: str) -> DataFrame:
    """Compare source and target row counts and exact sums per group. Supports batch and streaming input."""
    return _compare_aggregates(
        _filter_valid_sides(rows), group_column, {"rows": lit(1)}, named(amount)
    )


def compare_profiles(
    rows: DataFrame, group_column: str, amount: str, distinct: Mapping[str, str]
) -> DataFrame:
    """Compare the ``compare_totals`` metrics plus exact distinct counts. ``distinct`` maps labels to column names."""
    side_metrics = (
        _filter_valid_sides(rows)
        .groupBy(group_column, "side")
        .agg(
            F.count("*").alias("rows"),
            *(
                count_distinct(named(name)).alias(label)
                for label, name in distinct.items()
            ),
            F.sum(named(amount)).cast(METRIC_TYPE).alias("amount"),
        )
    )
    return _compare_aggregates(
        side_metrics,
        group_column,
        {label: col(label) for label in ("rows", *distinct)},
        col("amount"),
    )


def _compare_aggregates(
    rows: DataFrame, group_column: str, counts: Mapping[str, Column], amount: Column
) -> DataFrame:
    """Sum the counts and amount for each side, and set ``agrees`` when all totals match."""
    totals = {
        side: {
            label: F.sum(when(_is_side(side), count).otherwise(0))
            for label, count in counts.items()
        }
        | {"amount": F.sum(when(_is_side(side), amount)).cast(METRIC_TYPE)}
        for side in SIDES
    }
    columns = [
        totals[side][label].alias(f"{side}_{label}")
        for label in (*counts, "amount")
        for side in SIDES
    ]
    source, target = (struct(*totals[side].values()) for side in SIDES)
    return rows.groupBy(group_column).agg(*columns, (source == target).alias("agrees"))


def preview_table(
    rows: DataFrame, group_column: str, columns: Sequence[str], count: int = 10
) -> DataFrame:
    """Return the first ``count`` rows per group, ordered by ``columns``, with the group's total row count."""
    top_rows = top_n_per_group(
        rows,
        "place",
        [group_column],
        [named(name).asc_nulls_last() for name in columns],
        count,
    )
    totals = rows.groupBy(group_column).agg(F.count("*").alias("total_rows"))
    return skew_safe_join(top_rows, totals, [group_column]).select(
        group_column, "place", "total_rows", *map(named, columns)
    )
