"""Run log tables and their three load modes: direct, buffered and staged.

Each load appends new calls to the detail table, then merges any unprocessed detail batches into the
summary. Loads are idempotent: the next load completes an interrupted one, and redelivered calls are
deduplicated by ``call_seq``, so no call is lost or double-counted.
"""

from collections.abc import Callable
from datetime import date, timedelta
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    from_json,
    isnull,
    left,
    lit,
    to_json,
    when,
)

from tallyhouse.functions.times import day
from tallyhouse.operators.changes import replace_by_key
from tallyhouse.operators.run_summary import (
    SUMMARY_COLUMNS,
    merge_run_log,
    update_run_log,
)
from tallyhouse.operators.skew import skew_safe_join
from tallyhouse.operators.staged_runs import (
    is_closed,
    compact_run_state,
    count_steps_per_run,
    staged_runs,
)
from tallyhouse.operators.steps import (
    DETAIL_SCHEMA,
    RUN_KEY,
    build_buffered_detail,
    validate_calls,
    build_direct_detail,
    deduplicate_calls,
    get_first_calls,
    parse_calls,
    prepare_steps,
    get_rejected_calls,
    run_date,
    get_opening_calls,
    build_step_records,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.folders import Folder, materialized, temporary_folder
from tallyhouse.sources.published import Journal, PartitionedTable
from tallyhouse.sources.tables import (
    AppendTable,
    UpsertTable,
    VersionedTable,
    append_rows,
    conform_to_schema,
)


class CallBatch:
    """A batch of raw incoming calls, with lower bounds used to prune reads of existing data."""

    def __init__(self, calls: DataFrame, scratch: Folder | None = None):
        """If ``scratch`` is given, validate once up front so later reads only join the small set of rejected calls."""
        self.calls = calls
        self.rejects = get_rejected_calls(calls)
        self._distinct = None
        self._numbers = calls.select("call_seq")
        self._lowest_number = None
        self._lock = Lock()
        if scratch:
            self.rejects = materialized(self.rejects, scratch)
            reject_reasons = self.rejects.select("call_seq", "reason")
            self.calls = skew_safe_join(calls, reject_reasons, ["call_seq"], "left")
            self._distinct = deduplicate_calls(calls).join(
                reject_reasons, "call_seq", "left"
            )

    def steps(self) -> DataFrame:
        """Build step records as ``prepare_steps`` does. The join to rejected calls reuses the deduplication shuffle."""
        return (
            prepare_steps(self.calls)
            if self._distinct is None
            else build_step_records(parse_calls(self._distinct))
        )

    def not_yet_in(self, table: AppendTable, df: DataFrame) -> DataFrame:
        """Return the rows of ``df``, derived from this batch, that are not yet in ``table``.

        File statistics let the scan skip data below the batch's minimum ``call_seq``.
        """
        if not table.batches():
            return df
        return _exclude_logged(
            df, table.read().filter(col("call_seq") >= self._lowest())
        )

    def rejects_not_in(self, quarantine: AppendTable) -> DataFrame:
        """Return rejected calls not yet quarantined. If the rejects are materialized, valid calls are not rescanned."""
        call_batch = self if self._distinct is None else CallBatch(self.rejects)
        return call_batch.not_yet_in(quarantine, self.rejects)

    def since_oldest_run(self) -> Column:
        valid_run_date = when(isnull("reason"), left("run_start", lit(8)))
        return _min_run_date_filter(
            validate_calls(self.calls).agg(F.min(valid_run_date)).first()[0]
        )

    def _lowest(self) -> Column:
        """Return the minimum ``call_seq``, cached under a lock as the quarantine and detail writes run concurrently."""
        with self._lock:
            if self._lowest_number is None:
                self._lowest_number = lit(
                    self._numbers.agg(F.min("call_seq")).first()[0]
                )
            return self._lowest_number


class RunLog:
    """Run log tables in one folder, with one batch per load. Each folder must use a single writer and load mode."""

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self.quarantine = AppendTable(folder / "rejected_calls")
        self.detail = AppendTable(folder / "step_detail")
        self.summary = UpsertTable(folder / "run_summary", [*RUN_KEY, "run_date"])
        self.closed_runs = AppendTable(folder / "closed_runs")
        self.open_runs = VersionedTable(folder / "open_runs")
        self.memory = UpsertTable(
            folder / "run_memory", [*RUN_KEY, "run_date", "step_no"]
        )

    def append_direct_detail(self, call_batch: CallBatch) -> None:
        steps = call_batch.not_yet_in(self.detail, call_batch.steps())
        existing_runs = None
        if self.detail.batches():
            # Prefer the much smaller summary or state table, unless an interrupted load left it stale.
            up_to_date_tables = (
                table
                for table in (self.summary, self.memory)
                if not self.detail.batches_not_in(table)
            )
            existing_runs = (
                next(up_to_date_tables, self.detail)
                .read()
                .filter(call_batch.since_oldest_run())
            )
        self._append(
            build_direct_detail(
                steps, get_opening_calls(call_batch.calls, existing_runs)
            )
        )

    def append_buffered_detail(self, call_batch: CallBatch) -> None:
        self._append(
            build_buffered_detail(
                call_batch.not_yet_in(self.detail, call_batch.steps())
            )
        )

    def _append(self, detail: DataFrame) -> None:
        """Append detail rows sorted by date and run, so data skipping by date works even within a backfill batch."""
        append_rows(
            self.detail,
            detail.sortWithinPartitions("run_date", *RUN_KEY),
            DETAIL_SCHEMA,
        )

    def receive(
        self,
        calls: DataFrame,
        append_detail: Callable[[CallBatch], None],
        check_first: bool = False,
    ) -> None:
        """Route each new call to the quarantine table or, via ``append_detail``, to the detail table.

        ``check_first`` validates the calls up front, which benefits direct mode because it scans them several times.
        """
        with temporary_folder(self.spark) as scratch:
            call_batch = CallBatch(calls, scratch if check_first else None)
            run_concurrently(
                self.spark,
                lambda: quarantine_malformed_calls(self.quarantine, call_batch),
                lambda: append_detail(call_batch),
            )

    def load_direct(self, calls: DataFrame) -> None:
        """Load calls in direct mode, applying them in sequence and upserting their runs into the summary."""
        self.receive(calls, self.append_direct_detail, check_first=True)
        self.upsert_summary(update_run_log)

    def flush(self, calls: DataFrame) -> None:
        """Load calls in buffered mode, as a single flush of each program's buffer."""
        self.receive(calls, self.append_buffered_detail)
        self.upsert_summary(merge_run_log)

    def load_staged(self, calls: DataFrame) -> None:
        """Load calls in staged mode: rows stay in ``open_runs`` until a final call moves them to ``closed_runs``."""
        self.receive(calls, self.append_direct_detail, check_first=True)
        for batch_id in self.detail.batches_not_in(self.open_runs):
            with temporary_folder(self.spark) as scratch:
                runs = materialized(self._staged_rows(batch_id, scratch), scratch)
                self.closed_runs.commit(runs.filter(is_closed()), batch_id)
                open_runs = runs.filter(~is_closed())
                if batch_id > 0:
                    batch_detail = self.detail.read_batch(batch_id)
                    open_runs = replace_by_key(
                        self.open_runs.read(), batch_detail, RUN_KEY, open_runs
                    )
                self.open_runs.commit(open_runs.select(*runs.columns), batch_id)

    def close_runs(self) -> None:
        """Apply unprocessed detail batches to ``closed_runs``, for callers that do not need ``open_runs``."""
        for batch_id in self.detail.batches_not_in(self.closed_runs):
            with temporary_folder(self.spark) as scratch:
                self.closed_runs.commit(
                    self._staged_rows(batch_id, scratch).filter(is_closed()), batch_id
                )

    def _staged_rows(self, batch_id: int, scratch: Folder) -> DataFrame:
        """Resume the batch's runs from the state table and update it, without reading earlier detail batches."""
        steps, step_counts, previous_state = (
            build_step_records(self.detail.read_batch(batch_id)),
            None,
            None,
        )
        if batch_id > 0:
            step_counts = materialized(
                count_steps_per_run(steps).withColumn("run_date", run_date()), scratch
            )
            matching_state = self.memory.read(
                only=step_counts.select(*RUN_KEY), before=batch_id
            )
            previous_state = materialized(
                matching_state.filter(_oldest_run_date_filter(step_counts)).drop(
                    "run_date", "changed_in"
                ),
                scratch,
            )
        updated_state = compact_run_state(steps, batch_id, previous_state).withColumn(
            "run_date", run_date()
        )
        runs, _ = run_concurrently(
            self.spark,
            lambda: staged_runs(
                steps, previous_state, batch_id, scratch=scratch, sizes=step_counts
            ),
            lambda: self.memory.commit(updated_state, batch_id),
        )
        return runs

    def upsert_summary(
        self, merge_fn: Callable[[DataFrame | None, DataFrame], DataFrame]
    ) -> None:
        """Upsert unprocessed detail batches into the summary using ``merge_fn(existing_runs, steps)``."""
        for batch_id in self.detail.batches_not_in(self.summary):
            steps = build_step_records(self.detail.read_batch(batch_id))
            existing_runs = (
                self.summary.read().filter(_oldest_run_date_filter(steps))
                if batch_id > 0
                else None
            )
            self.summary.commit(
                merge_fn(existing_runs, steps).withColumn("run_date", run_date()),
                batch_id,
            )


class DailyRunLog:
    """Direct-mode run log stored as two plain tables, partitioned by ``run_date`` with files sorted by run.

    A load updates both tables atomically. It reads and writes only partitions with incoming calls, appending to
    the detail partitions and overwriting the summary partitions.
    """

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self.quarantine = AppendTable(folder / "rejected_calls")
        self._journal = Journal(folder, "changes")
        self.detail = PartitionedTable(
            folder / "step_detail", "run_date", [*RUN_KEY, "call_seq"], self._journal
        )
        self.summary = PartitionedTable(
            folder / "run_summary", "run_date", RUN_KEY, self._journal
        )

    def load(self, calls: DataFrame) -> None:
        """Load calls that are not yet logged, with the same semantics as ``RunLog.load_direct``."""
        with self._journal.change() as pending_change, temporary_folder(
            self.spark
        ) as scratch:
            call_batch = CallBatch(calls, scratch)
            steps, first_calls, existing_runs = (
                call_batch.steps(),
                get_first_calls(call_batch.calls),
                None,
            )
            if self.summary.partitions():
                first_calls = materialized(first_calls, scratch)
                partition_filter = _partition_filter(first_calls)
                steps = _exclude_logged(
                    steps, self.detail.read(DETAIL_SCHEMA).filter(partition_filter)
                )
                existing_runs = self.summary.read().filter(partition_filter)
            detail = conform_to_schema(
                build_direct_detail(
                    steps, get_opening_calls(first_calls, existing_runs)
                ),
                DETAIL_SCHEMA,
            )
            run_concurrently(
                self.spark,
                lambda: quarantine_malformed_calls(self.quarantine, call_batch),
                lambda: self.detail.append(detail),
            )
            self._summarize(self.detail.appended(pending_change), existing_runs)

    def _summarize(
        self, appended_table: PartitionedTable, existing_runs: DataFrame | None
    ) -> None:
        """Merge new detail files into the summary. Their sort order by run aids map-side aggregation."""
        detail = appended_table.read(DETAIL_SCHEMA)
        runs = update_run_log(existing_runs, build_step_records(detail)).drop("action")
        if existing_runs is not None:
            affected_partition_runs = existing_runs.filter(
                col("run_date").cast("string").isin(appended_table.partitions())
            ).select(*SUMMARY_COLUMNS)
            runs = replace_by_key(
                affected_partition_runs, detail, RUN_KEY, runs
            ).select(*SUMMARY_COLUMNS)
        self.summary.commit(runs.withColumn("run_date", run_date()))

    def expire(self, as_of: date | str, retention_days: int) -> None:
        """Remove partitions dated more than ``retention_days`` before ``as_of`` from both tables."""
        cutoff_date = date.fromisoformat(str(as_of)) - timedelta(retention_days)
        for table in (self.detail, self.summary):
            table.retire(
                lambda partition_date: date.fromisoformat(partition_date) < cutoff_date
            )


def quarantine_malformed_calls(quarantine: AppendTable, call_batch: CallBatch) -> None:
    """Quarantine each malformed call exactly once, with all its fields and the rejection reason."""
    quarantine.commit(call_batch.rejects_not_in(quarantine))


def _exclude_logged(df: DataFrame, logged_calls: DataFrame) -> DataFrame:
    """Drop rows whose ``call_seq`` is already logged, using a left join and a null filter.

    An anti join would be pushed below deduplication, sending all duplicates of a call to a single task.
    """
    logged_keys = logged_calls.select("call_seq", lit(True).alias("stored"))
    return (
        df.join(logged_keys, "call_seq", "left").filter(isnull("stored")).drop("stored")
    )


def _min_run_date_filter(min_date: date | str | None) -> Column:
    """Build a predicate that skips older runs. It uses the date because Spark has no statistics for TIMESTAMP_NTZ."""
    return col("run_date") >= day(min_date) if min_date else lit(False)


def _oldest_run_date_filter(df: DataFrame) -> Column:
    return _min_run_date_filter(df.agg(F.min("run_date")).first()[0])


def _partition_filter(df: DataFrame) -> Column:
    """Build a partition pruning predicate for the run dates in ``df``, collecting at most one value per day."""
    dates_json = df.agg(to_json(collect_set(run_date()))).first()[0]
    return array_contains(from_json(lit(dates_json), "array<date>"), col("run_date"))
