"""Skew-tolerant joins, running totals and rankings."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tallyhouse.functions.times import integer_divide
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.folders import Folder, materialized

BOUNDARIES_PER_PARTITION = 8

# Inputs up to this size fit easily in one task, so range bucketing is not worth the overhead.
UNSLICED_ROWS = 32_768

AggregateSpec = tuple[Callable[[Column | str], Column], Column]


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup with one row per key, allowing hot keys to be split across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if no adjacent aggregate shares the join's
    partitioning, and a lookup is nearly always such an aggregate. A null-safe join has its own partitioning
    expressions, so it can be split unless it is directly followed by another on the same keys. Null keys
    match each other; drop them from the lookup if that is not wanted. Spark still broadcasts a lookup
    whose measured size is small enough.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def partitioned_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``skew_safe_join`` as a shuffle hash join, for lookups that grow with the input.

    Each task holds only its own partition of the lookup. Without the hint, Spark would estimate the lookup's
    size from its compressed files and broadcast keys that take 50 times as much memory. The input is streamed
    against a hash table, so it is not buffered for sorting either.
    """
    return skew_safe_join(rows, lookup.hint("shuffle_hash"), keys, how)


def split_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    threshold: int,
    scratch: Folder | None = None,
    key_counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups of at most ``threshold`` rows and hot-key groups (None if there are none).

    Pass each key's ``count`` as ``key_counts`` if it is already known or cheaper to compute than ``rows``.
    """
    key_counts = rows.groupBy(*keys).count() if key_counts is None else key_counts
    hot_keys = materialized(
        key_counts.filter(col("count") > threshold).select(*keys), scratch
    )
    if hot_keys.isEmpty():
        return rows, None
    hot_rows = materialized(skew_safe_join(rows, hot_keys, keys, "left_semi"), scratch)
    return skew_safe_join(rows, hot_keys, keys, "left_anti"), hot_rows


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    bucket_by: Column | None,
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Add aggregates over the rows that precede each row in its group; null for the first row.

    A plain window would sort a whole group in one task. Instead, each group is split into range buckets by
    ``bucket_by``, which must be non-decreasing along ``order_by``. Each bucket is windowed separately, starting
    with a carry row that holds the aggregate of all earlier buckets. Only these rows, one per bucket, are
    shuffled to a single task per group.

    ``aggregates`` maps each output column name to a function (``F.sum``, ``F.min`` or ``F.max``) and its input.
    """
    inputs = {name: value for name, (_, value) in aggregates.items()}

    def aggregate_preceding(window):
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_func(name).over(preceding)
            for name, (agg_func, _) in aggregates.items()
        }

    if bucket_by is None:
        return rows.withColumns(inputs).withColumns(
            aggregate_preceding(Window.partitionBy(*keys).orderBy(*order_by))
        )
    bucketed = rows.withColumns({"_slice": bucket_by, **inputs})
    carry_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_rows = (
        bucketed.groupBy(*keys, "_slice")
        .agg(
            *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items())
        )
        .withColumns(
            {
                **aggregate_preceding(carry_window),
                "_carry": F.row_number().over(carry_window) > 1,
            }
        )
        .filter("_carry")
    )
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy(
        asc_nulls_last("_carry"), *order_by
    )
    return (
        bucketed.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(aggregate_preceding(bucket_window))
        .filter(col("_carry").isNull())
        .drop("_slice", "_carry")
    )


def with_row_number(
    rows: DataFrame,
    output_col: str,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    bucket_by: Column | None,
) -> DataFrame:
    """Add a 1-based row number within each group, bucketed as in ``with_preceding_aggregates``."""
    preceding_counts = with_preceding_aggregates(
        rows, keys, order_by, bucket_by, **{output_col: (F.sum, lit(1))}
    )
    return preceding_counts.withColumn(output_col, coalesce(output_col, lit(0)) + 1)


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random value in [0, 1) for deterministic sampling."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def sample_by_hash(
    rows: DataFrame, keys: Sequence[str], sample_size: int, row_count: int | None = None
) -> DataFrame:
    """Sample up to ``sample_size`` rows with the lowest key hashes. ``row_count`` is the input size, if known."""
    key_hash = hash_fraction(*keys)
    row_count = rows.count() if row_count is None else row_count
    # Without the pre-filter, every scan task would send a full sample to the task that merges them.
    return (
        rows.filter(key_hash < (2 * sample_size + 100) / max(row_count, 1))
        .orderBy(key_hash)
        .limit(sample_size)
    )


def range_bucket_id(rows: DataFrame, order_by: Sequence[Column | str]) -> Column | None:
    """Return a bucket ID that splits a unique ascending sort key into ranges of roughly equal size.

    Returns None for inputs of at most ``UNSLICED_ROWS`` rows. Boundaries are sampled from the keys, a few per
    shuffle partition, and embedded as a literal. A retried task therefore assigns its rows to the same buckets,
    which Spark's range partitioning does not guarantee.
    """
    row_count = rows.count()
    return (
        _search_range_boundaries(rows, order_by, row_count)
        if row_count > UNSLICED_ROWS
        else None
    )


def _search_range_boundaries(
    rows: DataFrame, order_by: Sequence[Column | str], row_count: int | None = None
) -> Column:
    num_boundaries = (
        BOUNDARIES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession) - 1
    )
    sort_key = struct(*order_by)
    sample = sample_by_hash(
        rows.select(sort_key.alias("cut")), ["cut"], num_boundaries, row_count
    )
    boundaries_json = sample.agg(to_json(sort_array(collect_list("cut")))).first()[0]
    boundaries = from_json(
        lit(boundaries_json), ArrayType(sample.schema["cut"].dataType)
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(
            try_element_at(boundaries, index + stride) <= sort_key, index + stride
        ).otherwise(index)

    binary_search_strides = lit(
        [1 << bit for bit in reversed(range(num_boundaries.bit_length()))]
    )
    return aggregate(binary_search_strides, lit(0), advance)


def range_partition_id(rows: DataFrame, order_by: Sequence[str]) -> Column:
    """Return a shuffle partition ID that splits the rows into balanced ranges of the sort key."""
    return integer_divide(
        _search_range_boundaries(rows, order_by), BOUNDARIES_PER_PARTITION
    ).cast("int")


def top_n_per_group(
    rows: DataFrame,
    output_col: str,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the top ``n`` rows per group, numbered from 1. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn(output_col, row_number)
        .filter(col(output_col) <= n)
        .withColumn(output_col, col(output_col).cast("long"))
    )


def total_count(rows: DataFrame) -> Column:
    """Return the row count as a scalar subquery, avoiding the single partition of ``count(*) OVER ()``."""
    return rows.agg(count("*")).scalar()
