"""Staged logging mode, in which a run stays in a staging table until a call closes it.

A call is final if it failed or has a closing step number. A non-final call upserts its run's open
row with its own counters plus those of all earlier calls with a lower step number. A final call moves
the open row to the summary and adds its own counters. If there is no open row, it is ignored unless it
is the run's first call. A run that resumes after an error can therefore close several times.

Only a few calls, referred to as anchors, determine the output rows: the non-final call before a final
one, a run's last call if it is not final, and a run's first call if it is final. Step numbers can
decrease, so an anchor's total depends on both call order and step order. Typical runs are short enough
to aggregate in a window. A looping run can be a hot key that accounts for much of the table, so it is
aggregated without shuffling all its calls to a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lead,
    lit,
    max_by,
    sequence,
    size,
    struct,
    when,
)

from tallyhouse.functions.aggregates import aggregate_columns
from tallyhouse.functions.times import integer_divide
from tallyhouse.operators.run_summary import (
    LAST_CALL_FIELDS,
    FIRST_CALL_FIELDS,
    SUMMARY_COLUMNS,
    enrich_runs,
    aggregate_run_facts,
    summary_error_text,
    to_yn_flag,
)
from tallyhouse.operators.skew import (
    range_bucket_id,
    split_hot_keys,
    skew_safe_join,
    with_preceding_aggregates,
)
from tallyhouse.operators.steps import (
    COUNTERS,
    FAILED,
    FINAL_STEP,
    RUN_KEY,
    SUCCEEDED,
    sum_counters,
)
from tallyhouse.sources.folders import Folder, materialized

LONG_RUN_THRESHOLD = 500

# Calls are ordered by load number, then by sequence number.
_CALL_ORDER = ["load_no", "call_seq"]
_CALL_COLUMNS = [
    *_CALL_ORDER,
    "is_final",
    *FIRST_CALL_FIELDS,
    *LAST_CALL_FIELDS,
    *COUNTERS,
]
_CLOSING_CALL_COLUMNS = [*_CALL_ORDER, "is_final", *LAST_CALL_FIELDS, *COUNTERS]
_SENTINEL_LOAD_NO = -1


def staged_runs(
    steps: DataFrame,
    memory: DataFrame | None = None,
    load_no: int = 0,
    long_run_calls: int = LONG_RUN_THRESHOLD,
    scratch: Folder | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return the closed summary rows and the remaining open rows produced by ``steps``.

    ``call_seq`` identifies the call that last wrote each row. To continue runs from earlier loads, pass their
    ``compact_run_state`` output as ``memory`` along with a higher ``load_no``. Pass stored ``count_steps_per_run``
    output as ``sizes`` to avoid recounting the steps.
    """
    calls = steps.withColumn("load_no", lit(load_no)).select(*RUN_KEY, *_CALL_COLUMNS)
    if memory is not None:
        calls = calls.unionByName(_state_to_calls(memory))
    short_runs, long_runs = split_hot_keys(
        calls,
        RUN_KEY,
        long_run_calls,
        scratch,
        count_steps_per_run(steps) if sizes is None else sizes,
    )
    anchors = _aggregate_short_run_anchors(short_runs)
    if long_runs is not None:
        anchors = anchors.unionByName(_aggregate_long_run_anchors(long_runs, scratch))

    closing_call = col("closer")
    summary_rows = anchors.select(
        *RUN_KEY,
        *FIRST_CALL_FIELDS,
        *(
            when(closing_call.isNull(), col(name))
            .otherwise(closing_call[name])
            .alias(name)
            for name in _CALL_ORDER + LAST_CALL_FIELDS
        ),
        *(
            (col(name) + coalesce(closing_call[name], lit(0))).alias(name)
            for name in COUNTERS
        ),
        to_yn_flag(col("is_final") | closing_call.isNotNull()).alias("finished"),
        col("is_final").alias("opens_run"),
    )
    return (
        enrich_runs(summary_rows.filter(col("load_no") == load_no))
        .withColumn("error_text", summary_error_text(col("opens_run")))
        .select("call_seq", *SUMMARY_COLUMNS)
    )


def count_steps_per_run(steps: DataFrame) -> DataFrame:
    """Return the step ``count`` for each run."""
    return steps.groupBy(*RUN_KEY).count()


def is_closed() -> Column:
    return col("finished") == "Y"


def _emits_summary_row() -> Column:
    return ~col("is_final") & coalesce("closer.is_final", lit(True))


def _aggregate_short_run_anchors(calls: DataFrame) -> DataFrame:
    """Return anchors with their totals and closing call (``closer``), for runs already known to be short."""
    run_window = Window.partitionBy(*RUN_KEY).orderBy(*_CALL_ORDER)
    preceding_calls = collect_list(struct("step_no", *COUNTERS)).over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_call = when(
        ~col("is_final"), lead(struct(*_CLOSING_CALL_COLUMNS)).over(run_window)
    )

    def add_lower_step_counts(name: str) -> Column:
        return aggregate(col("lower")[name], col(name), lambda acc, x: acc + x)

    return (
        calls.withColumns({"earlier": preceding_calls, "closer": next_call})
        .filter(_emits_summary_row() | (col("is_final") & (size("earlier") == 0)))
        .withColumn(
            "lower", F.filter("earlier", lambda call: call["step_no"] < col("step_no"))
        )
        .withColumns({name: add_lower_step_counts(name) for name in COUNTERS})
        .drop("earlier", "lower")
    )


def _aggregate_long_run_anchors(calls: DataFrame, scratch: Folder | None) -> DataFrame:
    """Return anchors with their totals and closing call (``closer``), for runs of any length.

    The prefix sum over step numbers is decomposed by decimal digit. For example, the steps below 472 are
    the hundreds 0 to 3, the tens 40 to 46 and the steps 470 and 471. Each call adds its counters to three
    bins (the ``lane`` column), one each for its hundred, ten and step, and each anchor queries the running
    totals of at most 27 bins. The work stays linear in the number of calls.
    """
    bucket_id = range_bucket_id(calls, [*RUN_KEY, *_CALL_ORDER])
    reversed_bucket_id = None if bucket_id is None else -bucket_id
    with_next_call = with_preceding_aggregates(
        calls,
        RUN_KEY,
        [desc(name) for name in _CALL_ORDER],
        reversed_bucket_id,
        closer=(F.min, struct(*_CLOSING_CALL_COLUMNS)),
    )
    anchors = materialized(with_next_call.filter(_emits_summary_row()), scratch)

    def explode_step_bins(rows: DataFrame) -> DataFrame:
        exploded = rows.select(
            *RUN_KEY,
            *_CALL_ORDER,
            "step_no",
            *COUNTERS,
            explode(lit([100, 10, 1])).alias("unit"),
        )
        return exploded.withColumn(
            "lane", integer_divide(col("step_no"), col("unit"))
        ).drop("step_no")

    step_bin = col("lane")
    first_bin = integer_divide(step_bin, 10) * 10
    bin_queries = (
        explode_step_bins(anchors)
        .filter(step_bin > first_bin)
        .select(
            *RUN_KEY,
            *_CALL_ORDER,
            "unit",
            explode(sequence(first_bin, step_bin - 1)).alias("lane"),
        )
        .withColumn("is_read", lit(True))
    )
    running_totals = with_preceding_aggregates(
        explode_step_bins(calls).unionByName(bin_queries, allowMissingColumns=True),
        [*RUN_KEY, "unit", "lane"],
        _CALL_ORDER,
        bucket_id,
        **{name: (F.sum, col(name)) for name in COUNTERS},
    )
    lower_step_totals = (
        running_totals.filter("is_read")
        .groupBy(*_CALL_ORDER)
        .agg(struct(*aggregate_columns(F.sum, COUNTERS)).alias("lower"))
    )
    anchor_totals = anchors.join(lower_step_totals, _CALL_ORDER, "left").withColumns(
        {name: col(name) + coalesce(col("lower")[name], lit(0)) for name in COUNTERS}
    )
    first_calls = (
        calls.groupBy(*RUN_KEY)
        .agg(F.min(struct(*_CALL_COLUMNS)).alias("first"))
        .select(*RUN_KEY, "first.*")
    )
    return anchor_totals.drop("lower").unionByName(
        first_calls.filter("is_final"), allowMissingColumns=True
    )


def compact_run_state(
    steps: DataFrame, load_no: Column | int, memory: DataFrame | None = None
) -> DataFrame:
    """Merge ``steps`` with the previous state in ``memory``, keeping only what later loads need.

    The state has one row per run and step number (at most 1,000 per run), with the step's totals and latest call.
    """
    state = steps.withColumn("load_no", lit(load_no)).select(
        *RUN_KEY,
        "step_no",
        *COUNTERS,
        struct(*_CALL_COLUMNS).alias("latest"),
        col("called_at").alias("last_seen"),
    )
    if memory is not None:
        state = state.unionByName(memory)
    return state.groupBy(*RUN_KEY, "step_no").agg(
        *aggregate_columns(F.sum, COUNTERS),
        *aggregate_columns(F.max, ["latest", "last_seen"]),
    )


def get_open_run_rows(memory: DataFrame) -> DataFrame:
    """Rebuild the open ``staged_runs`` row from saved state for each run whose last call is not final."""
    last_call = col("last")
    lower_step_totals = {
        name: F.sum(when(col("step_no") < last_call["step_no"], col(name)).otherwise(0))
        for name in COUNTERS
    }
    open_runs = (
        memory.withColumn("last", F.max("latest").over(Window.partitionBy(*RUN_KEY)))
        .filter(~last_call["is_final"])
        .groupBy(*RUN_KEY, "last")
        .agg(
            *(
                (last_call[name] + total).alias(name)
                for name, total in lower_step_totals.items()
            )
        )
        .withColumns(
            {
                name: last_call[name]
                for name in ["call_seq", *FIRST_CALL_FIELDS, *LAST_CALL_FIELDS]
            }
        )
    )
    return (
        enrich_runs(open_runs)
        .withColumn("finished", lit("N"))
        .select("call_seq", *SUMMARY_COLUMNS)
    )


def _state_to_calls(memory: DataFrame) -> DataFrame:
    """Expand saved state into each step's latest call, preceded by a synthetic call that sums any earlier counts."""
    latest_call = col("latest")
    synthetic_call = latest_call.withField("load_no", lit(_SENTINEL_LOAD_NO))
    has_earlier_counts = lit(False)
    for name in COUNTERS:
        synthetic_call = synthetic_call.withField(name, col(name) - latest_call[name])
        has_earlier_counts |= col(name) != latest_call[name]
    return memory.select(
        *RUN_KEY,
        inline(
            when(has_earlier_counts, array(synthetic_call, latest_call)).otherwise(
                array(latest_call)
            )
        ),
    )


def get_last_calls(steps: DataFrame) -> DataFrame:
    """Return each run's last call. The run is open unless that call has ``is_final`` set."""
    last_call_columns = aggregate_columns(
        max_by, ["step_no", "step_end", "is_final"], "call_seq"
    )
    return steps.groupBy(*RUN_KEY).agg(
        F.max("call_seq").alias("call_seq"), *last_call_columns
    )


def open_calls(steps: DataFrame) -> DataFrame:
    """Return the last call of each run that is still open."""
    return get_last_calls(steps).filter(~col("is_final")).drop("is_final")


def mark_known_runs(steps: DataFrame, logged_steps: DataFrame) -> DataFrame:
    """Add each step's ``run_state`` ('new', 'open' or 'recorded') based on the previously logged steps."""
    run_states = get_last_calls(logged_steps).select(
        *RUN_KEY, when(col("is_final"), "recorded").otherwise("open").alias("run_state")
    )
    return skew_safe_join(steps, run_states, RUN_KEY, "left").fillna(
        "new", ["run_state"]
    )


def compare_log_versions(steps: DataFrame) -> DataFrame:
    """Return runs with multiple staged rows, or whose result, finished flag or total differs across logging modes."""
    staged = (
        staged_runs(steps)
        .groupBy(*RUN_KEY)
        .agg(
            max_by("result_code", "call_seq").alias("staged_result"),
            max_by("finished", "call_seq").alias("staged_finished"),
            max_by(sum_counters(), "call_seq").alias("staged_total"),
            count("*").alias("staged_rows"),
        )
    )
    comparison = (
        aggregate_run_facts(steps)
        .join(staged, RUN_KEY)
        .select(
            *RUN_KEY,
            when(col("last_failed"), FAILED)
            .otherwise(SUCCEEDED)
            .alias("direct_result"),
            "staged_result",
            when(col("had_error"), FAILED)
            .otherwise(SUCCEEDED)
            .alias("buffered_result"),
            to_yn_flag((col("step_no") >= FINAL_STEP) & (col("call_count") > 1)).alias(
                "direct_finished"
            ),
            "staged_finished",
            lit("Y").alias("buffered_finished"),
            sum_counters().alias("direct_total"),
            "staged_total",
            sum_counters().alias("buffered_total"),
            "staged_rows",
        )
    )
    has_mismatch = col("staged_rows") > 1
    for field in ("result", "finished", "total"):
        for mode in ("staged", "buffered"):
            has_mismatch |= col(f"direct_{field}") != col(f"{mode}_{field}")
    return comparison.filter(has_mismatch)
