"""Pack each run's step records into ordered array buffers, and explode them back into rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, posexplode, sort_array, struct

from tallyhouse.operators.skew import range_bucket_id, split_hot_keys, with_row_number
from tallyhouse.operators.steps import (
    RUN_KEY,
    STEP_COLUMNS,
    deduplicate_calls,
    build_step_records,
)
from tallyhouse.sources.folders import materialized

MAX_RECORDS_PER_PAGE = 2_000

_PAGE_KEY = [*RUN_KEY, "first_pos"]

# The columns that ``build_step_records`` needs, besides ``RUN_KEY``, to derive ``STEP_COLUMNS``.
_TYPED_FIELDS = """call_seq target_table step_name base_date step_no round_no step_start step_end row_count dml_kind
    error_no error_detail""".split()


def buffer_steps(
    steps: DataFrame,
    page_records: int = MAX_RECORDS_PER_PAGE,
    repeated: DataFrame | None = None,
) -> DataFrame:
    """Collect each run's steps into a ``records`` array in call order. Requires one step record per call.

    Runs longer than ``page_records`` are split into pages, one per row, each starting at offset ``first_pos``. Paging
    needs only call sequence numbers; pass ``steps_with_repeats`` as ``repeated`` to get them without shuffling ``steps``.
    """
    call_keys = (steps if repeated is None else repeated).select(*RUN_KEY, "call_seq")
    _, long_run_calls = split_hot_keys(call_keys, RUN_KEY, page_records)
    if long_run_calls is None:
        # Partition by the run key only: a constant key would stop Spark from reusing the partitioning for the groupBy.
        paged = _collect_records(
            steps.withColumn("first_pos", lit(0).cast("long")), RUN_KEY
        )
    else:
        # Use a sort-merge join: deduplication already partitioned and sorted the steps, and the right side can be large.
        paged = steps.join(
            _assign_pages(long_run_calls, page_records).hint("merge"),
            "call_seq",
            "left",
        ).fillna(0, ["first_pos"])
        paged = _collect_records(paged, _PAGE_KEY)
    record = struct(*(name for name in STEP_COLUMNS if name not in RUN_KEY))
    return paged.groupBy(*_PAGE_KEY).agg(
        sort_array(collect_list(record)).alias("records")
    )


def _assign_pages(call_keys: DataFrame, page_records: int) -> DataFrame:
    """Map each ``call_seq`` in a long run to the start offset (``first_pos``) of its page."""
    calls = materialized(deduplicate_calls(call_keys))
    numbered = with_row_number(
        calls,
        "position",
        RUN_KEY,
        ["call_seq"],
        range_bucket_id(calls, [*RUN_KEY, "call_seq"]),
    )
    offset = col("position") - 1
    return numbered.select(
        "call_seq", (offset - offset % page_records).alias("first_pos")
    )


def _collect_records(paged: DataFrame, partition_keys: list[str]) -> DataFrame:
    """Shuffle only the page key and typed fields, then rebuild the step records. No-op if a typed field is missing."""
    if not set(_TYPED_FIELDS) <= set(paged.columns):
        return paged
    return build_step_records(
        paged.select(*_PAGE_KEY, *_TYPED_FIELDS).repartition(*partition_keys)
    )


def unnest_steps(buffers: DataFrame) -> DataFrame:
    """Explode buffers into step records with a zero-based ``buffer_pos``."""
    exploded = buffers.select(
        *RUN_KEY, "first_pos", posexplode("records").alias("offset", "record")
    )
    return exploded.select(
        *RUN_KEY, "record.*", (col("first_pos") + col("offset")).alias("buffer_pos")
    )
