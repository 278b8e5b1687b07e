"""Generators for small edge-case tables. All data, including the corrupted text, is synthetic.

Values are sampled from small pools so that keys collide and every branch is exercised often.
"""

import random
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
SENTINEL_DATE = date(606, 6, 6)
DAYS = [
    None,
    date(2025, 12, 31),
    *[date(2026, 1, 1)] * 2,
    date(2026, 1, 31),
    date(2026, 3, 1),
    date(2029, 1, 1),
]
LOAD_TIMESTAMPS = [
    datetime(2026, 2, 1),
    datetime(2026, 2, 28, 23, 59, 59),
    datetime(2026, 3, 1),
    datetime(2026, 3, 8, 2, 30),
]
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    f"\ta{IDEOGRAPHIC_SPACE}",
    "가나다",
    "A가😀b",
    "２",
    "«»",
    "\\N",
    "가" * 70,
]
TEXTS += [
    'say "hi", ok',
    '"',
    '""',
    "two\nlines",
    "ends\n",
    "a\r\nb",
    "\r",
    "#note",
    "back\\",
    "null",
]
TIMES = [
    "20260228235950",
    "20260301000010",
    "20260308023000",
    "20260308031500",
    "20251102013000",
    "20240229120000",
]
BAD_TIMES = [
    "",
    "2026",
    "20260229000000",
    "20260431000000",
    "20260101240000",
    "20260101000060",
    "00000101000000",
]
BAD_TIMES += [
    " 20260101000000",
    "20260101000000\n",
    "２０２６0101000000",
    "+2026010100000",
    "21000229000000",
]
PROGRAMS = [
    "MIG_1",
    "mig_x",
    "AEBpay1",
    "aeb",
    "WF_C__st1",
    "wf_i",
    "MISAA_1",
    "m",
    "wcsbb_1",
    "",
    "가나다라",
    " MIG_",
]
TABLES = ["T1", "T2", "T3", "t1", " T1", f"T2{IDEOGRAPHIC_SPACE}", "", "표", "A.B"]


class RandomDataGenerator(random.Random):
    def rows(self, count: int, id_column: str | None = None, **pools) -> list[dict]:
        """Generate rows by sampling each field from a sequence or callable, optionally adding sparse unique IDs."""
        records = [
            {name: self._one(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]
        ids = sorted(self.sample(range(-100_000, 400_000), count))
        return (
            [
                row | {id_column: row_id}
                for row, row_id in zip(records, ids, strict=True)
            ]
            if id_column
            else records
        )

    def mostly(self, common_values: list, rare_values: list) -> Callable:
        return lambda: self.choice(
            rare_values if self.random() < 0.06 else common_values
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def _one(self, pool):
        return pool() if callable(pool) else self.choice(pool)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables, enforcing only the nullability and uniqueness constraints of the real data."""
    rng = RandomDataGenerator(seed)
    return {
        **_generate_billing_tables(rng),
        **_generate_schema_check_tables(rng),
        "step_calls": _generate_step_calls(rng),
        "report_history": _generate_report_history(rng),
        "snapshot_history": _generate_snapshot_history(rng),
        "slip_extracts": _generate_slip_extracts(rng),
        "control_lines": _generate_control_lines(rng),
        "job_attributes": _generate_job_attributes(rng),
        "job_scripts": _generate_job_scripts(rng),
    }


def _generate_billing_tables(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    item_pools = {
        "bill_no": range(14),
        "product_code": ["101", "201", "701", "801", " 2", "", None],
        "mgmt_no": range(3),
    }
    item_pools |= {
        "detail_code": rng.mostly(["00"], ["01", "00 ", None]),
        "deleted": rng.mostly([0], [1, 2, None]),
    }
    lines = rng.rows(
        500,
        **item_pools,
        member_no=[1, 2, 3, None],
        member_seq=[1, 2, None],
        installment_no=[-1, 0, 1, 2, None],
        month_count=[0, 0, 1, 2, 2, None],
        paid=[0, 1, 1, 1, 2, None],
        due_date=DAYS,
        last_receipt_date=[SENTINEL_DATE, SENTINEL_DATE, None, date(2026, 1, 1)],
        hold_code=["N", "A", "Z", "a", "", None],
        amount=[-5, 100, None],
        loaded_at=LOAD_TIMESTAMPS,
    )
    headers = rng.rows(
        20,
        bill_no=range(14),
        last_due_date=DAYS,
        last_receipt_date=[SENTINEL_DATE, *DAYS],
    )
    return {
        "bill_lines": rng.with_repeats(lines),
        "bill_headers": rng.with_repeats(headers),
        "credit_items": rng.rows(
            500, **item_pools, bill_code=rng.mostly(["00"], ["10", None])
        ),
    }


def _generate_step_calls(rng: RandomDataGenerator) -> list[dict]:
    def generate_called_at() -> datetime:
        delay = timedelta(
            hours=rng.choice([0, 0, 1, 6, 12]), milliseconds=rng.choice([0, 0, 900])
        )
        return rng.choice(LOAD_TIMESTAMPS) + delay

    edge_case_dates = [
        "202613",
        "",
        " 202601",
        "202601\t",
        "20260231",
        "000101",
        "189912",
        "202601xx",
    ]
    edge_case_counts = ["", "1.0", " 1", "1\n", "1234567890123", "999999999999"]
    calls = rng.rows(
        500,
        "call_seq",
        program_id=rng.mostly(PROGRAMS, [None]),
        target_table=["DW.T1", "DM.T2", "DW.A.B", "T", ".T", "DW.", "", None],
        step_name=TEXTS,
        base_date=rng.mostly(["20260131", "20260131", "202402", None], edge_case_dates),
        step_no=rng.mostly(
            [0, 1, 1, 2, 10, 11, 105, 997, 998, 999, 999], [None, -1, 1000]
        ),
        run_start=rng.mostly(TIMES, [None, "00010102000000", *BAD_TIMES]),
        step_start=rng.mostly([None, *TIMES], BAD_TIMES),
        step_end=rng.mostly([None, *TIMES], BAD_TIMES),
        row_count=rng.mostly(
            [None, "0", "7", "+5", "-3", "007", "1200"], edge_case_counts
        ),
        error_no=[None, "0", "0", "0", "0", "0", "0", "88", "305", "", "00"],
        error_detail=[None, 0, -1, 88],
        dml_kind=["I", "I", "D", "L", "R", "i", "X", None],
        round_no=["01", "", None],
        called_at=generate_called_at,
        returned_at=[None, *LOAD_TIMESTAMPS],
    )
    boundary_fields = {
        "program_id": "W",
        "step_no": 1,
        "base_date": None,
        "row_count": None,
        "step_start": None,
    }
    calls[0] |= boundary_fields | {
        "run_start": "00010101000000",
        "step_end": "99991231235959",
    }
    calls[-1] |= boundary_fields | {
        "run_start": "99991231235959",
        "step_end": "15821010000000",
    }
    return rng.with_repeats(calls)


def _generate_schema_check_tables(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    type_pools = {
        "data_type": rng.mostly(["NUMBER"], ["number", None]),
        "data_length": rng.mostly([None], ["", "5"]),
        "data_scale": rng.mostly([None], [" 2"]),
    }
    findings = rng.rows(
        400,
        "finding_id",
        layer=rng.mostly(["DW", "DM"], [None]),
        table_name=[None, *TABLES[:2], *TABLES[4:7]],
        column_name=TEXTS,
        check_class=["01", "02", None],
        kind=[
            "1테이블검증",
            "2테이블컬럼검증",
            "2차테이블컬럼검증",
            *["3테이블컬럼TYPE검증"] * 2,
            "0기타",
            "2",
            None,
        ],
        message=TEXTS,
        **type_pools,
    )
    catalog = rng.rows(
        110,
        "entry_id",
        side=rng.mostly(["actual", "declared"], ["other"]),
        layer=["DW", "DM"],
        table_name=TABLES,
        column_name=rng.mostly(["a"], ["A", "a ", "", "열", "b"]),
        **type_pools,
    )
    excluded = rng.with_repeats(
        rng.rows(8, layer=["DW", "DM", None], table_name=[None, *TABLES])
    )
    return {
        "meta_findings": findings,
        "column_catalog": catalog,
        "excluded_tables": excluded,
    }


def _generate_report_history(rng: RandomDataGenerator) -> list[dict]:
    key_pools = {
        "base_date": ["20260330", "20260331", "2026", "20260101"],
        "layer": ["DW", "DM"],
        "table_name": TABLES,
        "column_name": ["a", "b"],
        "check_class": ["03"],
        "check_type": ["04", "04", "04", "4", "02"],
        "round_no": ["01", "1", "9", "09", "10", "100", "", "x", "7\n"],
    }
    by_key = {
        tuple(map(row.get, key_pools)): row
        for row in rng.rows(300, **key_pools, result_flag=[0, 0, 1, 1, 2, None])
    }
    rows = list(by_key.values())
    return [
        *rows,
        rows[0] | {"base_date": "20250101", "check_type": "04", "round_no": "99"},
    ]


def _generate_stats_json(rng: RandomDataGenerator) -> str | None:
    if rng.random() < 0.12:
        payload = '{"FILTER_CNT":1}'
        return rng.choice(
            [
                None,
                "",
                "{}",
                "[]",
                "7",
                "null",
                payload[:-1],
                f"{payload} x",
                payload * 2,
                f"[{payload}]",
            ]
        )
    integer_values = ["10", "10", "10.0", "1000E-2", "11", "0", "-3", "40"]
    values = [
        *integer_values,
        "1.005",
        "-1.005",
        "1e3",
        "null",
        '"10"',
        "true",
        "[1]",
        "{}",
    ]
    metric_names = rng.sample(
        ["distinct_카드번호", "sum_정산금액", "sum_a.b", "other", "SUM_x"],
        rng.randint(0, 4),
    )
    metrics = (
        "{"
        + ", ".join(f'"{name}" : {rng.choice(values)}' for name in metric_names)
        + "}"
    )
    fields = [
        '"FILTER_TYPE":'
        + rng.choice(['"stat_dt"', '"a \\"1e5\\": 2\\\\"', "5", "null", "true"]),
        '"FILTER_VALUE":' + rng.choice(['"20260101"', "20260101", '""']),
        '"FILTER_CNT":' + rng.choice(integer_values + values),
        '"METRICS_CNT":'
        + rng.choice([metrics] * 6 + ["null", "[1]", '"{\\"sum_a\\":1}"']),
        '"filter_cnt":99',
    ]
    return " {" + ",".join(rng.sample(fields, rng.randint(4, 5))) + "}\n"


def _generate_snapshot_history(rng: RandomDataGenerator) -> list[dict]:
    return rng.rows(
        300,
        "snapshot_id",
        side=rng.mostly(["source", "target"], ["other"]),
        program_name=["P", None],
        table_name=["DW.T1", "DM.T2", "DW.A.B", "bill_lines"],
        stat_dt=[date(2026, 1, 1), *(date(2026, 3, day) for day in range(12, 32))],
        seq=[-1, 0, 1, 1, 3],
        all_cnt=[0, 10, 10],
        stats_json=lambda: _generate_stats_json(rng),
        created_at=LOAD_TIMESTAMPS,
    )


def _generate_slip_extracts(rng: RandomDataGenerator) -> list[dict]:
    subsecond_times = [
        "202603080230005",
        "20260101000000123456",
        "202601010000001234567",
    ]
    source_rows = rng.rows(
        120,
        slip_no=range(150),
        side=["source"],
        stat_dt=DAYS,
        stat_ym=["202601", "202601 ", "202512", None],
        member_no=[1, 2, None],
        merchant_name=TEXTS,
        sales_amount=[
            None,
            Decimal("0.00"),
            Decimal("-0.05"),
            Decimal("9999999999999.99"),
        ],
        product_amount=[None, Decimal("1.50")],
        purchase_count=[None, -300, -3, -1, 0, 1, 2, 4, 5, 9],
        approved_text=[None, "15821010000000", *TIMES, *BAD_TIMES, *subsecond_times],
        legacy_record=lambda: rng.choice(
            [None, "", "".join(rng.choices("ab 가😀\n«", k=rng.randint(1, 45)))]
        ),
        loaded_at=[
            datetime(2026, 1, 1, 15, tzinfo=UTC),
            datetime(2026, 3, 8, 14, 59, 59, 999999, tzinfo=UTC),
        ],
    )
    overrides = [
        {},
        {},
        {"merchant_name": ""},
        {"merchant_name": None, "member_no": 3},
        {"sales_amount": Decimal(0)},
    ]
    side = rng.mostly(["target"], ["other"])
    return rng.with_repeats(
        source_rows
        + [slip | {"side": side()} | rng.choice(overrides) for slip in source_rows]
    )


def _generate_job_attributes(rng: RandomDataGenerator) -> list[dict]:
    jobs = [f"J{i}" for i in range(30)] + ["j1", "작업"]
    conditions = ["{}-OK", "{}-OK x", "\t{}-OK" + IDEOGRAPHIC_SPACE + "x"] * 4 + [
        "x {}-OK",
        "-OK",
        "{}-ok",
        "X-OK",
        "",
    ]
    commands = [None, "sh", *(f" sh  run\t{name} x" for name in PROGRAMS)]
    job_pools = {"application": ["A", None], "job_group": ["G", None], "job_name": jobs}
    rows = rng.rows(
        90, **job_pools, attr_name=["MONTH", "DESCRIPTION", "month"], attr_value=TEXTS
    )
    rows += rng.rows(16, **job_pools, attr_name=["CMDLINE"], attr_value=commands)
    rows += rng.rows(
        36,
        **job_pools,
        attr_name=["INCOND"],
        attr_value=[text.format(j) for text in conditions for j in jobs],
    )
    rows = rng.with_repeats(rows)
    schedule_pools = {
        "DAYSCAL": [
            "EVERYDAY",
            " EVERYDAY",
            "BANKDAY",
            "FIRSTDAY",
            "LASTDAY",
            "everyday",
            "",
            None,
        ],
        "MONTH": [
            "1-12",
            "1-12",
            "03,2",
            "1-1,3-99999999999999999999",
            "3-1",
            "1, 2,x,,1-2-3",
        ],
        "TIMEFROM": ["0000", "0230", "2359", "2400", "230", ""],
        "TIMEUNTIL": ["0000", "0229", "0230 ", "2359", "0060", None],
    }
    for name, values in schedule_pools.items():
        rows += rng.rows(60, **job_pools, attr_name=[name], attr_value=values)
    return rows


def _generate_job_scripts(rng: RandomDataGenerator) -> list[dict]:
    scripts = [
        None,
        "",
        "-- :later\r\n/* :no */;",
        "SELECT 1::int, ':no' AS `:no`",
        "SELECT :program_id, :run_mode",
    ]
    scripts += [
        "SELECT :job_seq || :Job_seq || :job_seq",
        "SELECT :standard_date -- it's\n, 'cut :off",
    ]
    file_names = [" m.sql", "m", *(f"{name}.sql" for name in PROGRAMS)]
    return rng.rows(
        60,
        "script_id",
        folder=["dw", "dm", ""],
        file_name=file_names,
        script_text=scripts,
    )


def _generate_control_lines(rng: RandomDataGenerator) -> list[dict]:
    flag_values = ["Y", "Y", "y", "", "N", " Y\t", "yes"]
    text_values = [
        "",
        "007",
        '"a,b"',
        '" say ""hi"" "',
        'a"b',
        ' "a',
        '"a"b"',
        '""',
        "#",
        "\\",
        "😀",
    ]
    scripts = [
        *PROGRAMS,
        "a/b/MIG_1.x",
        "AEBPAY_실시간승인수신",
        "auth/AEBPAY_실시간승인수신",
    ]
    job_pools = {
        "mid": ["bill", "card", "auth", "temp", "", "Bill", " bill"],
        "pgm_id": ["a.b/m", *(f"{name}.sql" for name in scripts)],
        "job_d": ["", "20260101"],
        "cycle": ["D", "M", ""],
        "use_yn": flag_values,
    }
    column_pools = {
        "v_sum_col": ["", "", "amount", "bill_no", "bill_no", "member_no", "hold_code"],
        "v_cnt_col": ["", "", "bill_no", "member_no", "loaded_at", "due_date", "PAID"],
        "v_filter_col": [
            "",
            "",
            "due_date",
            "due_date",
            "last_receipt_date",
            "loaded_at",
        ],
    }
    pools = {
        "dw": job_pools
        | dict.fromkeys(["target_table", "job_seq", "temp_table"], text_values),
        "dm": job_pools | {"tbl_nm": text_values},
        "profile": {
            "v_program_name": text_values,
            "v_stat_dt": ["20260101"] * 6
            + ["20260301", "20190101", "20260230", "202601"],
            "v_table_name": ["bill_lines"] * 6
            + ["bill_headers", "credit_items", " slip_extracts", "step_calls"],
            **dict.fromkeys(
                ["v_use_yn", "v_metric_sum_yn", "v_metric_cnt_yn", "v_filter_yn"],
                flag_values,
            ),
            **{
                prefix + index: columns
                for prefix, columns in column_pools.items()
                for index in "12"
            },
        },
    }
    lines = []
    for file_id, list_type in enumerate(["dw", "dm", "dw", "dm", "profile"]):
        columns = rng.sample(
            [*pools[list_type], "", "cycle", " mid"],
            len(pools[list_type]) + (3 if list_type == "profile" else 2),
        )
        csv_lines = [
            rng.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}" * 2]) + ",".join(columns)
        ]
        for _ in range(80 if list_type == "profile" else 20):
            fields = [
                rng.choice(pools[list_type].get(name, text_values))
                for name in [*columns, "surplus"]
            ]
            csv_lines.append(
                ",".join(
                    fields[
                        : rng.choice(
                            [2, len(columns), len(columns), len(columns), len(fields)]
                        )
                    ]
                )
            )
        csv_lines += [
            "",
            ",,,",
            " ,",
            "  # note,x",
            '"#quoted",x',
            '"",""',
            'bill,"unclosed,quote',
            csv_lines[-1],
        ]
        lines += [
            {
                "line_id": index * 30_000 + file_id,
                "file_id": file_id,
                "list_type": list_type,
                "line_text": text,
            }
            for index, text in enumerate(csv_lines)
        ]
    return lines
