import random
import re
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tallyhouse.operators import run_summary, step_buffers
from tallyhouse.operators.run_summary import SUMMARY_COLUMNS
from tallyhouse.operators.staged_runs import staged_runs
from tallyhouse.operators.steps import (
    DETAIL_COLUMNS,
    STEP_COLUMNS,
    prepare_steps,
    steps_with_repeats,
)
from tallyhouse.plans import run_log, run_log_sql
from tallyhouse.plans.log_tables import DailyRunLog, RunLog
from tallyhouse.session import settings
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.inputs import read_input
from tests.models import STAGED_COLUMNS, generate_irregular_calls, staged_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_step_call,
    executed_plans,
    count_input_scans,
    stop_at_commit,
    table,
    write_inputs,
)

# Each case lists a run's calls as (step, inserted rows, error), followed by the expected
# (rows, result, finished) summaries for the direct, staged and buffered logging modes.
RUN_CASES = {
    "ends": (
        [(1, 10, None), (999, 5, None)],
        [(15, "00", "Y")],
        [(15, "00", "Y")],
        [(15, "00", "Y")],
    ),
    "only_ends": (
        [(999, 5, None)],
        [(5, "00", "N")],
        [(5, "00", "Y")],
        [(5, "00", "Y")],
    ),
    "open": ([(1, 10, None)], [(10, "00", "N")], [(10, "00", "N")], [(10, "00", "Y")]),
    "fails": (
        [(1, 10, None), (2, 1, "E")],
        [(11, "99", "N")],
        [(11, "99", "Y")],
        [(11, "99", "Y")],
    ),
    "retries": (
        [(1, 10, None), (1, 7, None), (999, 0, None)],
        [(17, "00", "Y")],
        [(7, "00", "Y")],
        [(17, "00", "Y")],
    ),
    "resumes": (
        [(1, 10, "E"), (2, 1, None), (999, 5, None)],
        [(16, "00", "Y")],
        [(10, "99", "Y"), (16, "00", "Y")],
        [(16, "99", "Y")],
    ),
}


@pytest.mark.parametrize(
    "fold, column",
    [(run_summary.run_summary, 1), (staged_runs, 2), (run_summary.flush_summary, 3)],
)
def test_run_summary_for_each_logging_mode(spark, fold, column):
    entries = [(name, entry) for name, case in RUN_CASES.items() for entry in case[0]]
    calls = [
        make_step_call(call_seq, *entry, program_id=name)
        for call_seq, (name, entry) in enumerate(entries)
    ]
    summary_df = fold(prepare_steps(table(spark, "step_calls", calls)))
    expected = [
        (name, *row) for name, case in RUN_CASES.items() for row in case[column]
    ]
    assert_same_rows(
        summary_df.select("program_id", "insert_count", "result_code", "finished"),
        expected,
    )


@pytest.mark.parametrize("long_run_calls", [0, 8, 10_000])
def test_staged_runs_match_sequential_reference_for_short_and_long_runs(
    spark, long_run_calls
):
    calls = generate_irregular_calls(seed=long_run_calls)
    runs_df = staged_runs(
        prepare_steps(table(spark, "step_calls", calls)), long_run_calls=long_run_calls
    )
    assert_same_rows(runs_df.select(*STAGED_COLUMNS), staged_rows(calls))


def test_staged_loads_resume_in_arrival_order_after_interrupted_commit(spark, tmp_path):
    calls = generate_irregular_calls(seed=3, count=2_400)
    random.Random(3).shuffle(calls)
    batches = [
        sorted(calls[start::3], key=lambda call: call["call_seq"]) for start in range(3)
    ]
    log = RunLog(Folder(spark, tmp_path))
    log.load_staged(table(spark, "step_calls", batches[0]))
    with stop_at_commit("open_runs", 1):
        log.load_staged(table(spark, "step_calls", batches[1]))
    log.load_staged(table(spark, "step_calls", batches[2] + batches[0][:50]))
    runs_df = log.closed_runs.read().union(log.open_runs.read())
    assert_same_rows(
        runs_df.select(*STAGED_COLUMNS),
        staged_rows([call for batch in batches for call in batch]),
    )


def test_direct_loads_do_not_double_count_after_interrupted_commit(
    spark, odd_data, tmp_path
):
    calls_df = read_input(spark, odd_data, "step_calls")
    with stop_at_commit("run_summary", 0):
        RunLog(Folder(spark, tmp_path)).load_direct(
            calls_df.filter("call_seq < 150000")
        )
    log = RunLog(Folder(spark, tmp_path))
    log.load_direct(calls_df)
    assert_matches_sql(
        log.summary.read().select(*SUMMARY_COLUMNS),
        odd_data,
        run_log_sql.RUN_LOG_DIRECT,
    )
    assert_matches_sql(
        log.detail.read().select(*DETAIL_COLUMNS),
        odd_data,
        run_log_sql.STEP_DETAIL_DIRECT,
    )
    rejected_df = log.quarantine.read()
    assert rejected_df.columns == [*calls_df.columns, "reason"]
    assert (
        rejected_df.count() + log.detail.read().count() == calls_df.distinct().count()
    )


def test_buffered_flush_is_idempotent(spark, odd_data, tmp_path):
    run_log.run_log_buffered(spark, odd_data, str(tmp_path))
    assert_matches_sql(
        run_log.run_log_buffered(spark, odd_data, str(tmp_path)),
        odd_data,
        run_log_sql.RUN_LOG_BUFFERED,
    )


def test_replace_open_runs_is_idempotent(spark, odd_data, tmp_path):
    first_df, second_df = (
        run_log.replace_open_runs(spark, odd_data, str(tmp_path)).drop("action")
        for _ in range(2)
    )
    assert_same_rows(second_df, first_df)


def test_long_buffers_are_paged_and_round_trip(spark):
    calls = generate_irregular_calls(seed=5)
    steps_df = prepare_steps(table(spark, "step_calls", calls))
    buffers_df = step_buffers.buffer_steps(steps_df, page_records=10)
    assert buffers_df.selectExpr("max(size(records))").first()[0] == 10
    records = (
        step_buffers.unnest_steps(buffers_df)
        .select(*STEP_COLUMNS, "buffer_pos")
        .collect()
    )
    assert_same_rows(
        [record[:-1] for record in records], steps_df.select(*STEP_COLUMNS)
    )
    program_ids = [call["program_id"] for call in calls]
    expected_positions = {
        call["call_seq"]: program_ids[:index].count(call["program_id"])
        for index, call in enumerate(calls)
    }
    assert {
        record.call_seq: record.buffer_pos for record in records
    } == expected_positions


@pytest.mark.parametrize("length", [20, step_buffers.MAX_RECORDS_PER_PAGE + 5])
def test_buffering_shuffles_full_rows_twice_without_derived_columns(
    spark, tmp_path, length
):
    calls = [
        make_step_call(call_seq, call_seq % 7, call_seq) for call_seq in range(length)
    ]
    data_dir = write_inputs(
        tmp_path,
        step_calls=[*calls, *calls[:9], make_step_call(-1, program_id="short")],
    )
    with executed_plans(spark) as plans:
        unnested_df = run_log.unnest_steps(spark, data_dir)
    shuffle_outputs = re.findall(
        r"\(\d+\) ShuffleQueryStage\nOutput .*", "".join(plans)
    )
    assert sum("step_name" in columns for columns in shuffle_outputs) == 2
    assert not any(
        "step_elapsed" in columns or "buf#" in columns for columns in shuffle_outputs
    )
    assert_matches_sql(unnested_df, data_dir, run_log_sql.UNNEST_STEPS)


def test_duplicate_and_invalid_calls_do_not_shift_page_boundaries(spark):
    short_run = [
        make_step_call(1, program_id="", target_table=None),
        make_step_call(2, 2, 5, "E", program_id="", dml_kind=None),
    ]
    long_run = [make_step_call(call_seq) for call_seq in range(10, 17)]
    calls_df = table(
        spark,
        "step_calls",
        [
            *short_run * 3,
            *long_run,
            *long_run[:2],
            make_step_call(3, 1000),
            make_step_call(4, program_id=None),
        ],
    )
    steps_df = prepare_steps(calls_df)
    buffers_df = step_buffers.buffer_steps(steps_df, 3, steps_with_repeats(calls_df))
    assert_same_rows(
        buffers_df.select("program_id", "first_pos", "records.call_seq"),
        [
            ("", 0, [1, 2]),
            ("WCSAA_1", 0, [10, 11, 12]),
            ("WCSAA_1", 3, [13, 14, 15]),
            ("WCSAA_1", 6, [16]),
        ],
    )
    assert_same_rows(
        step_buffers.buffer_steps(steps_df.select(*STEP_COLUMNS), 3), buffers_df
    )
    assert step_buffers.buffer_steps(steps_df.limit(0)).isEmpty()


def test_partitioned_write_overwrites_only_incoming_dates(spark, tmp_path):
    def make_calls_for_day(day: int, count: int) -> list[dict]:
        run_starts = [f"2026010{day}0000{n % 3}0" for n in range(count)]
        return [
            make_step_call(day * 100 + n, program_id=f"W{-n % 7}", run_start=start)
            for n, start in enumerate(run_starts)
        ]

    out_dir = tmp_path / "out"
    first_dir = write_inputs(
        tmp_path / "first",
        step_calls=make_calls_for_day(1, 40) + make_calls_for_day(2, 30),
    )
    second_dir = write_inputs(
        tmp_path / "second",
        step_calls=make_calls_for_day(2, 5) + make_calls_for_day(3, 1),
    )
    run_log.write_partitioned_log(spark, first_dir, str(out_dir))
    totals_df = run_log.write_partitioned_log(spark, second_dir, str(out_dir)).select(
        "run_date", "detail_rows"
    )
    assert_same_rows(
        totals_df,
        [(date(2026, 1, 1), 40), (date(2026, 1, 2), 5), (date(2026, 1, 3), 1)],
    )
    files = list(out_dir.glob("daily_step_detail/run_date=*/*.parquet"))
    assert (
        files and spark.read.parquet(str(out_dir / "daily_step_detail")).count() == 46
    )
    for path in files:
        sort_keys = [
            (row["program_id"], row["run_start"])
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_retention_keeps_cutoff_and_future_dates(spark, tmp_path):
    run_starts = ["20260107235959", "20260108000000", "20260111000000"]
    data_dir = write_inputs(
        tmp_path,
        step_calls=[
            make_step_call(call_seq, run_start=start)
            for call_seq, start in enumerate(run_starts)
        ],
    )
    retained_df = run_log.retain_recent(spark, data_dir, as_of="2026-01-10", days=2)
    assert_same_rows(retained_df.select("call_seq", "age_days"), [(1, 2), (2, -1)])


def test_retention_uses_predicate_pushdown_and_partition_pruning(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        step_calls=[make_step_call(1, run_start="20200101000000"), make_step_call(2)],
    )
    with executed_plans(spark) as plans:
        run_log.retain_recent(spark, data_dir)
    pushed_filters = [
        line
        for plan in plans
        for line in plan.splitlines()
        if line.startswith("PushedFilters")
    ]
    assert pushed_filters and all(
        "GreaterThanOrEqual(run_start,20240331)" in filters
        for filters in pushed_filters
    )

    run_log.write_partitioned_log(spark, data_dir, str(tmp_path))
    # Corrupt a file in the expired partition so the test fails if it is read.
    next(tmp_path.glob("daily_step_detail/run_date=2020-01-01/*.parquet")).write_bytes(
        b"not parquet"
    )
    assert_same_rows(
        run_log.retain_recent(spark, "unused", str(tmp_path)).select("call_seq"), [(2,)]
    )


def test_staged_load_continues_run_without_scanning_earlier_detail_batches(
    spark, tmp_path
):
    log = RunLog(Folder(spark, tmp_path))
    for calls in (
        [make_step_call(1, 1, 10)],
        [make_step_call(2, 2, 5)],
        [make_step_call(3, 999, 1)],
    ):
        log.receive(table(spark, "step_calls", calls), log.append_buffered_detail)
        with executed_plans(spark) as plans:
            log.close_runs()
    assert set(re.findall(r"/step_detail([^]]*)]", "".join(plans))) == {"/batch=2"}
    assert_same_rows(
        log.closed_runs.read().select("call_seq", "insert_count"), [(3, 16)]
    )


def test_close_runs_avoids_redundant_batch_scans(spark, tmp_path):
    calls = generate_irregular_calls(seed=4, count=300)
    log = RunLog(Folder(spark, tmp_path))
    for name, batch in (("first", calls[:150]), ("second", calls[100:])):
        data_dir = write_inputs(tmp_path / name, step_calls=batch)
        with executed_plans(spark) as plans:
            log.receive(
                read_input(spark, data_dir, "step_calls"), log.append_buffered_detail
            )
            log.close_runs()
    assert count_input_scans(plans, "step_calls.parquet") == 3
    assert count_input_scans(plans, "step_detail/batch=1") == 3
    assert (
        sum(
            ") Window\n" in plan and "closer" in plan and "/closed_runs/" in plan
            for plan in plans
        )
        == 1
    )
    expected_closed_runs = [row for row in staged_rows(calls) if row[-1] == "Y"]
    assert_same_rows(
        log.closed_runs.read().select(*STAGED_COLUMNS), expected_closed_runs
    )


def test_close_runs_handles_invalid_calls_duplicates_and_empty_batches(spark, tmp_path):
    first_batch = [
        make_step_call(1, 1, 10),
        make_step_call(1, 1, 10),
        make_step_call(2, program_id=None),
    ]
    last_batch = [
        *first_batch,
        make_step_call(3, 2, None, target_table=None),
        make_step_call(4, run_start=None),
        make_step_call(5, 999, 1),
    ]
    log = RunLog(Folder(spark, tmp_path))
    for calls in (first_batch, [], last_batch):
        log.receive(table(spark, "step_calls", calls), log.append_buffered_detail)
        log.close_runs()
    assert_same_rows(
        log.closed_runs.read().select(*STAGED_COLUMNS), [(5, None, 11, "Y")]
    )
    assert_same_rows(
        log.quarantine.read().select("call_seq", "reason"), [(2, "key"), (4, "key")]
    )


def test_direct_load_validates_calls_once(spark, small_data, tmp_path):
    for _ in range(2):
        with executed_plans(spark) as plans:
            run_log.run_log_direct(spark, small_data, str(tmp_path))
        assert sum("RLIKE(row_count" in plan for plan in plans) == 1


def test_direct_load_shuffles_full_rows_once_with_auto_broadcast_disabled(
    spark, odd_data
):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), executed_plans(spark) as plans:
        summary_df = run_log.run_log_direct(spark, odd_data)
    (detail_plan,) = (plan for plan in plans if "opens_run" in plan)
    shuffle_outputs = re.findall(r"\(\d+\) ShuffleQueryStage\nOutput .*", detail_plan)
    assert sum("step_name" in columns for columns in shuffle_outputs) == 1
    assert_matches_sql(summary_df, odd_data, run_log_sql.RUN_LOG_DIRECT)


def test_daily_log_rewrites_only_affected_partitions_and_drops_expired_ones(
    spark, tmp_path
):
    def make_call_for_day(day: int, call_seq: int, *fields, late: bool = False) -> dict:
        return make_step_call(
            call_seq,
            *fields,
            run_start=f"2026010{day}000000",
            called_at=datetime(2026, 3 if late else 1, 1),
        )

    initial_calls = [
        make_call_for_day(1, 1),
        make_call_for_day(2, 2, 1, 10),
        make_call_for_day(3, 3, 1, 10),
        make_call_for_day(3, 4, 1000),
        make_call_for_day(3, 7) | {"program_id": "other"},
    ]
    late_calls = [
        make_call_for_day(3, 5, 2, 5, "E", late=True),
        make_call_for_day(4, 6, 1, 1, late=True) | {"dml_kind": "U"},
    ]
    log = DailyRunLog(Folder(spark, tmp_path / "daily_log"))
    log_dir = tmp_path / "daily_log"
    log.load(table(spark, "step_calls", initial_calls))
    unaffected_files = set(log_dir.glob("*/run_date=2026-01-02/*.parquet"))

    data_dir = write_inputs(
        tmp_path, step_calls=initial_calls + late_calls + late_calls
    )
    for _ in range(2):
        totals_df = run_log.maintain_run_log(
            spark, data_dir, str(tmp_path), as_of="2026-01-03", days=1
        )
        assert_same_rows(
            totals_df,
            [
                ("summary", date(2026, 1, 2), 1, 1, 0, 10, "kept"),
                ("detail", date(2026, 1, 2), 1, 1, 0, 10, "kept"),
                ("summary", date(2026, 1, 3), 2, 2, 1, 15, "changed"),
                ("detail", date(2026, 1, 3), 3, 2, 1, 15, "changed"),
                ("summary", date(2026, 1, 4), 1, 1, 0, 0, "added"),
                ("detail", date(2026, 1, 4), 1, 1, 0, 1, "added"),
            ],
        )
    assert (
        len(unaffected_files) == 2
        and set(log_dir.glob("*/run_date=2026-01-02/*.parquet")) == unaffected_files
    )
    assert sorted(
        row.call_seq
        for row in spark.read.parquet(str(log_dir / "step_detail")).collect()
    ) == [2, 3, 5, 6, 7]
    assert_same_rows(log.quarantine.read().select("call_seq", "reason"), [(4, "step")])


def test_daily_summary_matches_batch_summary(spark, odd_data, tmp_path):
    run_log.maintain_run_log(spark, odd_data, str(tmp_path), as_of="0001-01-01", days=0)
    daily_summary_df = spark.read.parquet(
        str(tmp_path / "daily_log" / "run_summary")
    ).select(*SUMMARY_COLUMNS)
    assert_matches_sql(
        daily_summary_df,
        odd_data,
        f"SELECT * EXCLUDE action FROM ({run_log_sql.UPDATE_RUN_LOG})",
    )


def test_daily_load_scans_input_three_times_without_range_partitioning(
    spark, small_data, tmp_path
):
    calls_df = read_input(spark, small_data, "step_calls")
    log = DailyRunLog(Folder(spark, tmp_path))
    for predicate in ("call_seq % 2 = 0", "call_seq % 2 = 1"):
        with executed_plans(spark) as plans:
            log.load(calls_df.filter(predicate))
        assert count_input_scans(plans, "step_calls.parquet") == 3
        assert not any("rangepartitioning" in plan for plan in plans)


def test_daily_load_handles_invalid_calls_duplicates_and_empty_batches(spark, tmp_path):
    min_date_fields = {"run_start": "00010101000000"}
    first_batch = [
        make_step_call(1, 1, 10),
        make_step_call(1, 1, 10),
        make_step_call(2, program_id=None),
        make_step_call(3, 1, 1, **min_date_fields),
        make_step_call(9, program_id=""),
    ]
    second_batch = [
        *first_batch,
        make_step_call(4, 2, 5, target_table=None),
        make_step_call(5, run_start=None),
        make_step_call(6, 2, 2, **min_date_fields),
    ]
    log = DailyRunLog(Folder(spark, tmp_path))
    for calls in ([], first_batch, [], second_batch, second_batch[2:3], second_batch):
        log.load(table(spark, "step_calls", calls))
    runs_df = log.summary.read().selectExpr(
        "program_id", "string(run_date)", "insert_count"
    )
    assert_same_rows(
        runs_df,
        [
            ("WCSAA_1", "2026-01-01", 15),
            ("WCSAA_1", "0001-01-01", 3),
            ("", "2026-01-01", 0),
        ],
    )
    assert_same_rows(
        log.detail.read().select("call_seq"), [(1,), (3,), (4,), (6,), (9,)]
    )
    assert_same_rows(
        log.quarantine.read().select("call_seq", "reason"), [(2, "key"), (5, "key")]
    )


def test_large_date_partition_is_split_into_sorted_files(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, step_calls=generate_irregular_calls(seed=7, count=3_000)
    )
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, small_partition_conf):
        totals_df = run_log.maintain_run_log(spark, data_dir, str(tmp_path))
    assert_matches_sql(totals_df, data_dir, run_log_sql.MAINTAIN_RUN_LOG)
    files = list(tmp_path.glob("daily_log/step_detail/run_date=2026-01-01/*.parquet"))
    assert len(files) > 1
    for path in files:
        sort_keys = [
            (row["program_id"], row["call_seq"])
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)
