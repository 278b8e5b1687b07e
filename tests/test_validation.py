import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tallyhouse.operators import profiles, snapshots
from tallyhouse.operators.listed_tables import parse_snapshots
from tallyhouse.plans import validation
from tallyhouse.session import settings
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.periods import scan_period
from tallyhouse.sources.published import ReplaceTable
from tests.support import assert_same_rows, make_df, write_inputs


def test_metrics_are_parsed_exactly_and_only_from_valid_json_objects(spark):
    # The malformed JSON strings are synthetic.
    cases = [
        (
            '{"FILTER_CNT":120E-1,"METRICS_CNT":{"s":123456789012345678905E-3}}',
            None,
            12,
            Decimal("123456789012345678.91"),
        ),
        (
            '{"METRICS_CNT":{"\\u0073":-1.005},"FILTER_TYPE":"a\\":1e5","FILTER_CNT":1.5}',
            'a":1e5',
            None,
            Decimal("-1.01"),
        ),
        (
            '{"FILTER_TYPE":7,"FILTER_CNT":"7","METRICS_CNT":{"s":true}}',
            None,
            None,
            None,
        ),
        (
            '{"FILTER_CNT":9223372036854775807,"METRICS_CNT":{"s":1e400}}',
            None,
            2**63 - 1,
            None,
        ),
    ]
    cases += [
        ('{"FILTER_CNT":5,"note":1,"note":{"a":1,"a":2}}', None, 5, None),
        (
            '{"FILTER_CNT":5,"METRICS_CNT":{"s":1,"t":2,"s":3},"FILTER_CNT":6}',
            None,
            6,
            Decimal(3),
        ),
        (
            '{"FILTER_TYPE":{"a":"b"},"METRICS_CNT":[{"s":1}],"FILTER_CNT":7}',
            None,
            7,
            None,
        ),
        ('{"METRICS_CNT":"none","FILTER_TYPE":"x"}', "x", None, None),
        ('{"FILTER_CNT":1},{"FILTER_CNT":2}', None, None, None),
        ('[{"FILTER_CNT":1}]', None, None, None),
        ("{'FILTER_TYPE':'x'}", None, None, None),
    ]
    invalid_suffixes = ("", "}]", "},1", ",1:2}", ',"a":01}', ',"a":NaN}')
    cases += [
        ('{"FILTER_TYPE":"x"' + suffix, None, None, None) for suffix in invalid_suffixes
    ]
    history_df = make_df(spark, "stats_json string", [case[:1] for case in cases])
    metrics_df = snapshots.read_snapshot_metrics(history_df, {"sum": "s"})
    assert_same_rows(metrics_df.drop("filter_value"), cases)


def test_snapshots_are_appended_with_date_version_and_timestamp(
    spark, small_data, tmp_path
):
    validation.validation_snapshot_flat(spark, small_data, str(tmp_path))
    empty_day_df = validation.validation_snapshot_nested(
        spark, small_data, str(tmp_path), stat_dt="1999-01-01", seq=4
    )
    assert json.loads(empty_day_df.first().filter_stats_json) == {
        "filter_type": "stat_dt",
        "stat_dt": "1999-01-01",
        "filtered_count": 0,
        "metrics": {"상품금액": None, "구매횟수": None},
    }
    stored_df = spark.read.parquet(str(tmp_path / "validation_summary")).dropna(
        subset="created_at"
    )
    assert_same_rows(
        stored_df.select("stat_dt", "seq"),
        [(date(2026, 1, 1), 1), (date(1999, 1, 1), 4)] * 2,
    )


def test_snapshot_supports_any_table_and_increments_version(spark, tmp_path):
    orders_df = make_df(
        spark,
        "`기준월` string, `합계` double",
        [("202602", 0.1), ("202602", 0.2), ("202601", 5.0)],
    )
    orders_df.write.parquet(str(tmp_path / "orders.parquet"))
    for seq in (1, 2):
        row = validation.validation_summary(
            spark, *[str(tmp_path)] * 2, "orders", "기준월", "202602", ("합계",)
        ).first()
        assert row[:4] == ("orders", date(2026, 2, 1), seq, 3)
        assert json.loads(row.filter_stats_json)["metrics"] == {"합계": 0.3}


def test_profiles_increment_versions_and_report_invalid_specs(spark, tmp_path):
    spec_lines = [
        "v_stat_dt,v_table_name,v_sum_col1,v_cnt_col1,v_filter_col1",
        "20260101,bill_lines,amount,amount,due_date",
        "20260101,bill_lines,hold_code,,",
        "20260101,bill_lines,,,",
    ]
    day = date(2026, 1, 1)
    data_dir = write_inputs(
        tmp_path / "in",
        control_lines=[
            {"line_id": i, "file_id": 1, "list_type": "profile", "line_text": line}
            for i, line in enumerate(spec_lines)
        ],
        bill_lines=[
            {"due_date": day, "amount": 5},
            {"due_date": day, "amount": 5},
            {"amount": 1},
        ],
        snapshot_history=[
            {
                "snapshot_id": 9,
                "side": "target",
                "table_name": "bill_lines",
                "stat_dt": day,
                "seq": 3,
            }
        ],
    )
    validation.profile_from_specs(spark, data_dir, str(tmp_path))
    second_run_df = validation.profile_from_specs(
        spark, data_dir, str(tmp_path)
    ).select("line_id", "seq", "metric", "metric_value")
    assert_same_rows(
        second_run_df,
        [
            (1, 6, "FILTER_CNT", 2),
            (1, 6, "distinct_amount", 1),
            (1, 6, "sum_amount", 10),
            (3, 7, "FILTER_CNT", 3),
        ],
    )
    history = sorted(spark.read.parquet(str(tmp_path / "snapshot_history")).collect())
    assert [(row.snapshot_id, row.seq) for row in history] == [
        (9, 3),
        (10, 4),
        (11, 5),
        (12, 6),
        (13, 7),
    ]
    assert json.loads(history[1].stats_json) == {
        "FILTER_TYPE": "due_date",
        "FILTER_VALUE": "20260101",
        "FILTER_CNT": 2,
        "METRICS_CNT": {"distinct_amount": 1, "sum_amount": 10},
    }
    problems_df = (
        ReplaceTable(Folder(spark, tmp_path / "profile_specs"))
        .read()
        .select("line_id", "problem")
        .dropna()
    )
    assert_same_rows(problems_df, [(2, "a summed column is missing or not numeric")])


def test_backfill_adds_versions_for_overlapping_dates(spark, small_data, tmp_path):
    for start_date, end_date in (
        ("2026-01-01", "2026-01-02"),
        ("2026-01-02", "2026-01-03"),
    ):
        validation.profile_backfill(
            spark, small_data, str(tmp_path), start_date, end_date
        )
    stored_df = spark.read.parquet(str(tmp_path / "daily_profiles")).selectExpr(
        "day(stat_dt)", "seq"
    )
    assert_same_rows(stored_df, [(1, 1), (2, 1), (2, 2), (3, 1)])


def test_profiles_accept_any_column_name(spark):
    df = make_df(
        spark,
        "`기준 일자` date, `a.b` long",
        [(date(2026, 1, 1), 2), (date(2026, 1, 1), 2), (None, 1)],
    )
    daily_profiles_df = profiles.profile_days(
        df, "기준 일자", "2026-01-01", "2026-01-02", ["a.b"], ["a.b"]
    )
    assert_same_rows(
        daily_profiles_df,
        [(date(2026, 1, 1), 3, 2, 1, 4), (date(2026, 1, 2), 3, 0, 0, None)],
    )


@pytest.mark.parametrize(
    "period",
    [None, "", "2026", "202613", "20260230", "2026-01", "202601\n", "２０２６01"],
)
def test_scan_period_rejects_invalid_period(spark, small_data, period):
    with pytest.raises(ValueError, match="period"):
        scan_period(read_input(spark, small_data, "slip_extracts"), "stat_ym", period)


@pytest.mark.parametrize(
    "value, partitioned",
    [
        ("make_date(2026, month, 1)", False),
        ("make_timestamp(2026, month, 9, 0, 0, 0)", False),
        ("concat('20260', month)", False),
        # Spark does not use file statistics for TIMESTAMP_NTZ, so only partition pruning can skip data.
        ("make_timestamp_ntz(2026, month, 1, 0, 0, 0)", True),
    ],
)
def test_scan_period_pushes_down_period_filter(spark, tmp_path, value, partitioned):
    df = spark.range(0, 400, numPartitions=4).selectExpr(
        "int(id div 100 + 1) AS month", f"{value} AS at"
    )
    with settings(spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}):
        df.write.parquet(str(tmp_path / "t"), partitionBy="at" if partitioned else None)
    period_df = scan_period(
        spark.read.schema(df.schema).parquet(str(tmp_path / "t")), "at", "202602"
    )
    assert len(period_df.collect()) == 100
    scan_node = period_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan_node.metrics().apply("numOutputRows").value() == 100


def test_scan_period_uses_business_time_zone_for_timestamps(spark):
    rows = [(hour, datetime(2026, 1, 1, hour, tzinfo=UTC)) for hour in (14, 15)]
    timestamps_df = make_df(spark, "hour long, at timestamp", rows)
    assert_same_rows(
        scan_period(timestamps_df, "at", "20260102").select("hour"), [(15,)]
    )


def test_small_values_are_summed_before_rounding(spark, tmp_path):
    fees_df = spark.range(1000).selectExpr(
        "'202601' AS month", "0.004::decimal(18, 4) AS fee", "0.004d AS rate"
    )
    fees_df.write.parquet(str(tmp_path / "fees.parquet"))
    options = {"table": "fees", "column": "month", "sums": ("fee", "rate")}
    snapshot = validation.validation_summary(spark, str(tmp_path), **options).first()
    assert json.loads(snapshot.filter_stats_json)["metrics"] == {"fee": 4, "rate": 4}
    assert_same_rows(
        validation.profile_table(spark, str(tmp_path), distinct=(), **options),
        [("202601", 1000, 4, 4)],
    )


def test_inspect_listed_tables_supports_any_schema(spark, tmp_path):
    columns = {
        "`a.b`": ("1234567890123456789.10", Decimal("1234567890123456789.10")),
        "`날짜`": ("DATE '0606-06-06'", "0606-06-06"),
        "wall": (
            "TIMESTAMP_NTZ '2026-03-08 02:30:00.000001'",
            "2026-03-08T02:30:00.000001",
        ),
        "instant": (
            "TIMESTAMP '2026-01-01 09:00:00.5+09:00'",
            "2026-01-01T00:00:00.500000Z",
        ),
        "nothing": ("string(null)", None),
    }
    df = spark.range(25).selectExpr(
        "id", *(f"{expr} AS {name}" for name, (expr, _) in columns.items())
    )
    df.write.parquet(str(tmp_path / "full.parquet"))
    df.limit(0).write.parquet(str(tmp_path / "empty.parquet"))
    empty, populated, missing = sorted(
        validation.inspect_listed_tables(
            spark, str(tmp_path), ("full", "gone", "empty", "full")
        ).collect()
    )
    assert (empty, missing) == (
        ("empty", True, 0, 6, 0, "[]"),
        ("gone", False, None, None, None, None),
    )
    sample = json.loads(populated.sample_json, parse_float=Decimal)
    assert (
        populated[:5] == ("full", True, 25, 6, 10)
        and len({row.pop("id") for row in sample}) == 10
    )
    assert (
        sample
        == [{name.strip("`"): expected for name, (_, expected) in columns.items()}] * 10
    )


def test_parses_snapshots_from_external_writers(spark):
    # The last JSON string is intentionally truncated.
    payloads = [
        '{\n  "filter_type": "stat_dt",\n  "stat_dt": "2026-01-01",\n  "filtered_count": 12,\n'
        '  "metrics": {\n    "상품금액": 98765.0,\n    "row_count": 7\n  }\n}\n',
        '{"filter_type":"stat_ym","stat_ym":"202601","filtered_count":0,"filtered_sum":null}',
        '{"filter_type":"stat_ym"',
    ]
    parsed_df = parse_snapshots(
        make_df(
            spark,
            "row_count long, filter_stats_json string",
            [(50, payload) for payload in payloads],
        )
    )
    assert list(map(tuple, parsed_df.collect())) == [
        (
            "stat_dt",
            "nested",
            {
                "row_count": 50,
                "filtered_count": 12,
                "상품금액": 98765,
                "metrics.row_count": 7,
            },
        ),
        (
            "stat_ym",
            "flat",
            {"row_count": 50, "filtered_count": 0, "filtered_sum": None},
        ),
        (None, None, {"row_count": 50}),
    ]


def test_reconcile_listed_tables_uses_latest_snapshots(spark, tmp_path):
    def write_fees(system_name: str, *rows: tuple) -> str:
        fees = [(month, Decimal(fee)) for month, fee in rows]
        make_df(spark, "month string, fee decimal(9,4)", fees).write.parquet(
            str(tmp_path / system_name / "fees.parquet")
        )
        return str(tmp_path / system_name)

    source_dir = write_fees(
        "old", ("202601", "1.001"), ("202602", "2"), ("202613", "9")
    )
    table_specs = [
        ["fees", "month", "month", ["fee"]],
        ["gone", "day"],
        ["fees", "typo"],
        ["fees", "month", "month"],
    ]
    validation.reconcile_listed_tables(
        spark, source_dir, str(tmp_path), source_dir, table_specs
    )
    target_dir = write_fees("new", ("202601", "1.002"))
    reconciled_df = validation.reconcile_listed_tables(
        spark, source_dir, str(tmp_path), target_dir, table_specs, seq=2
    )
    assert_same_rows(
        reconciled_df.selectExpr("month(stat_dt)", *reconciled_df.columns[3:]),
        [
            (1, "row_count", 3, 1, -2, "mismatch"),
            (1, "filtered_count", 1, 1, 0, "match"),
            (1, "filtered_sum", 1, 1, 0, "mismatch"),
            (2, "row_count", 3, 1, -2, "mismatch"),
            (2, "filtered_count", 1, 0, -1, "mismatch"),
            (2, "filtered_sum", 2, None, None, "mismatch"),
        ],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "target/validation_summary")).select("seq"),
        [(1,), (2,)] * 2,
    )
    problems_df = spark.read.parquet(str(tmp_path / "list_problems")).drop("problem")
    assert_same_rows(problems_df, [spec[:2] for spec in table_specs[1:]])
