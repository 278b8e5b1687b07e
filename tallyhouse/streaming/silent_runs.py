"""State expiration and alerting for inactive runs in a stream of calls."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    isnull,
    least,
    lit,
    session_window,
    struct,
    timestamp_seconds,
    when,
)

from tallyhouse.functions.times import epoch_seconds
from tallyhouse.operators.skew import skew_safe_join
from tallyhouse.operators.staged_runs import (
    is_closed,
    get_open_run_rows,
    compact_run_state,
    staged_runs,
)
from tallyhouse.operators.steps import (
    RUN_KEY,
    STEP_COLUMNS,
    normalize_status,
    parse_calls,
    prepare_steps,
)
from tallyhouse.plans.log_tables import CallBatch, quarantine_malformed_calls
from tallyhouse.session import run_concurrently
from tallyhouse.sources.folders import Folder, materialized, temporary_folder
from tallyhouse.sources.tables import AppendTable, VersionedTable

# Merging sessions before the shuffle is opt-in. Without it, every call of a high-volume run goes to one task.
LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

QUORUM = 3

# Falls in the year 2255. Later timestamps are clamped to this value to avoid overflow when scaled.
_MAX_SCALABLE_EPOCH_SECONDS = 9_000_000_000


class ExpiringRunLog:
    """A staged run log that bounds its state by evicting inactive runs after each batch.

    ``ended`` stores closed rows and the open row of each evicted run. A later call restarts an evicted run with empty
    state. If that call is itself older than the expiration cutoff, it may duplicate an evicted call, so it is written
    to ``overdue`` instead of being counted. Malformed calls are written to ``quarantine``.

    The event-time clock is the latest ``called_at`` reached by ``QUORUM`` distinct runs, so clock skew in a single
    run cannot advance it.

    State is stored in a table rather than the per-key state store. This lets each micro-batch reuse the batch
    operator, which stays in the JVM and distributes a high-volume run across many tasks.
    """

    def __init__(self, folder: Folder, timeout: timedelta):
        self.spark = folder.spark
        self.silent_for = timeout
        self.ended = AppendTable(folder / "ended_runs")
        self.overdue = AppendTable(folder / "overdue_steps")
        self.quarantine = AppendTable(folder / "rejected_calls")
        self.memory = VersionedTable(folder / "run_memory")
        self.clock = VersionedTable(folder / "clock")

    def add_batch(self, calls: DataFrame, batch_id: int) -> None:
        state = _active(self.memory.read_batch(batch_id - 1)) if batch_id > 0 else None
        with temporary_folder(self.spark) as scratch:
            new_steps = materialized(self._new_steps(calls, state, batch_id), scratch)
            on_time_steps = new_steps.filter(~col("overdue"))
            runs, *_ = run_concurrently(
                self.spark,
                lambda: staged_runs(on_time_steps, state, batch_id, scratch=scratch),
                lambda: self._remember(on_time_steps, state, batch_id),
                lambda: self.overdue.commit(
                    new_steps.filter("overdue").select(*STEP_COLUMNS), batch_id
                ),
                lambda: quarantine_malformed_calls(self.quarantine, CallBatch(calls)),
            )
            expired = get_open_run_rows(
                self.memory.read_batch(batch_id).filter("expired")
            )
            self.ended.commit(
                _with_run_state(runs.filter(is_closed()), "closed").union(
                    _with_run_state(expired, "expired")
                ),
                batch_id,
            )
        for state_table in (self.memory, self.clock):
            state_table.discard_own_versions(before=batch_id - 1)

    def read(self) -> DataFrame:
        """Return all rows with their ``run_state``: closed, expired or open."""
        return self.ended.read().union(
            _with_run_state(get_open_run_rows(_active(self.memory.read())), "open")
        )

    def _new_steps(
        self, calls: DataFrame, state: DataFrame | None, batch_id: int
    ) -> DataFrame:
        """Deduplicate steps against the stored state and flag overdue ones.

        A run's calls arrive in order, so any call at or below its last stored ``call_seq`` is a duplicate.
        """
        steps = prepare_steps(calls)
        if state is None:
            return steps.withColumn("overdue", lit(False))
        high_water_marks = state.groupBy(*RUN_KEY).agg(
            F.max("latest.call_seq").alias("seen_through")
        )
        is_unknown_run = isnull("seen_through")
        is_late = col("called_at") < self._horizon(batch_id - 1)
        return (
            skew_safe_join(steps, high_water_marks, RUN_KEY, "left")
            .filter(is_unknown_run | (col("call_seq") > col("seen_through")))
            .withColumn("overdue", is_unknown_run & is_late.eqNullSafe(True))
        )

    def _remember(
        self, steps: DataFrame, state: DataFrame | None, batch_id: int
    ) -> None:
        """Commit the batch's event-time clock and run state. Runs marked ``expired`` are evicted in the next batch."""
        self.clock.commit(self._witnesses(steps, batch_id), batch_id)
        is_expired = F.max("last_seen").over(
            Window.partitionBy(*RUN_KEY)
        ) < self._horizon(batch_id)
        self.memory.commit(
            compact_run_state(steps, batch_id, state).withColumn(
                "expired", is_expired.eqNullSafe(True)
            ),
            batch_id,
        )

    def _witnesses(self, steps: DataFrame, batch_id: int) -> DataFrame:
        """Return the ``QUORUM`` most recently active runs, each with its latest ``called_at``.

        The earliest of these timestamps is the current event time. The others are capped at one day after it;
        otherwise, runs with skewed clocks could accumulate over time and form a quorum.
        """
        call_times = steps.select(*RUN_KEY, "called_at")
        if batch_id > 0:
            call_times = call_times.union(self.clock.read_batch(batch_id - 1))
        runs = call_times.groupBy(*RUN_KEY).agg(F.max("called_at").alias("called_at"))
        latest_runs = runs.orderBy(desc("called_at"), *RUN_KEY).limit(QUORUM)
        upper_bound = F.min("called_at").over(Window.partitionBy()) + timedelta(days=1)
        return latest_runs.withColumn("called_at", least("called_at", upper_bound))

    def _horizon(self, batch_id: int) -> Column:
        """Return the cutoff after a batch, or null without a quorum. Runs last seen before the cutoff expire."""
        event_time = when(count("*") == QUORUM, F.min("called_at"))
        return (
            self.clock.read_batch(batch_id).agg(event_time - self.silent_for).scalar()
        )


def _active(state: DataFrame) -> DataFrame:
    return state.filter(~col("expired")).drop("expired")


def _with_run_state(df: DataFrame, run_state: str) -> DataFrame:
    return df.withColumn("run_state", lit(run_state))


def silence_alerts(calls: DataFrame, timeout: timedelta) -> DataFrame:
    """Return non-final calls that are not followed by another call from the same run within ``timeout``.

    Calls must arrive in ``called_at`` order. Each run's calls form a session window with a gap of ``timeout``,
    and only the last call is kept as state. The watermark closes the session once any call is past the deadline.
    Spark tracks watermarks in milliseconds, so event time is scaled by 1000 for microsecond precision.
    """
    last_call = col("last")
    seconds = least(
        greatest(epoch_seconds(col("called_at")), lit(0)),
        lit(_MAX_SCALABLE_EPOCH_SECONDS),
    )
    return (
        normalize_status(parse_calls(calls))
        .withColumn("event_time", timestamp_seconds(seconds * 1000))
        .withWatermark("event_time", "1 millisecond")
        .groupBy(
            *RUN_KEY,
            session_window(
                "event_time", f"{int(timeout.total_seconds() * 1000)} seconds"
            ),
        )
        .agg(
            F.max(struct("called_at", "call_seq", "step_no", "is_final")).alias("last")
        )
        .filter(~last_call["is_final"])
        .select(
            "last.call_seq",
            *RUN_KEY,
            "last.step_no",
            (last_call["called_at"] + timeout).alias("deadline"),
        )
    )
