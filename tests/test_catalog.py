import csv
import json
import random

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions.csv_line import parse_csv_line
from tallyhouse.operators.control_lists import BYTE_ORDER_MARK
from tallyhouse.operators.scripts import MissingParameterError
from tallyhouse.plans import catalog
from tests.support import assert_same_rows, make_df, records, write_inputs


def write_files(base_dir, files: dict[str, str]) -> str:
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(text.encode())
    return str(base_dir)


def test_parse_csv_line_matches_stdlib_csv_reader(spark):
    rng = random.Random(1)
    lines = [
        "".join(rng.choices('""",, a가\\', k=rng.randint(1, 10))) for _ in range(4_000)
    ] + ['"' + 'a""' * 20_000]
    parsed_df = make_df(spark, "line string", [(line,) for line in lines]).select(
        "line", parse_csv_line(col("line"))
    )
    assert_same_rows(parsed_df, [(line, next(csv.reader([line]))) for line in lines])


def test_builds_launch_plan_from_csv_and_environment_files(spark, tmp_path):
    environment = {
        "dw": {
            "job_d": "20260330",
            "mids": ["bill"],
            "params": ["standard_date", "job_seq", "unknown"],
        },
        "dm": {"params": ["standard_date", "program_id", "table_name"]},
    }
    files = {
        "dm/a.csv": "pgm_id,tbl_nm,job_d,mid\r\nx/mart.v2.sql,표,20260101,bill\r\n",
        "dw/b.csv": "mid,pgm_id,job_seq\nbill,second.sql,02",
        "dw/a.csv": BYTE_ORDER_MARK
        + "mid,pgm_id,use_yn,\n # note\n,,,\n card\t,first.sql,y,x\nbill,off.sql,N\n",
        "environment.json": json.dumps(environment),
    }
    path_args = {
        "lists_dir": write_files(tmp_path, files),
        "environment": str(tmp_path / "environment.json"),
    }

    def get_job_params(**arguments: str) -> dict[int, dict[str, str]]:
        params_by_job = {}
        for row in catalog.job_launch_plan(
            spark, "unused", **path_args, **arguments
        ).collect():
            params_by_job.setdefault(row.job_no, {})[row.param_name] = row.param_value
        return params_by_job

    assert get_job_params(mid="all") == {
        1: {"standard_date": "20260330", "job_seq": "", "unknown": ""},
        2: {"standard_date": "20260330", "job_seq": "02", "unknown": ""},
        3: {"standard_date": "20260101", "program_id": "mart.v2", "table_name": "표"},
    }
    assert get_job_params(mid="bill", job_d="20260215", job_seq="7") == {
        1: {"standard_date": "20260215", "job_seq": "7", "unknown": ""}
    }
    assert get_job_params(mid="card") == {}
    with pytest.raises(ValueError, match="unknown launch arguments"):
        get_job_params(jobd="20260215")


@pytest.mark.parametrize(
    "text", [None, "[]", "{", '{"dw": 1}', '{"dw": {"mids": "bill"}}']
)
def test_load_environment_rejects_missing_or_malformed_file(spark, tmp_path, text):
    write_files(tmp_path, {"environment.json": text} if text else {})
    with pytest.raises(ValueError if text else FileNotFoundError):
        catalog.load_environment(spark, str(tmp_path / "environment.json"))


def test_export_writes_unescaped_utf8_and_overwrites_previous_output(
    spark, small_data, tmp_path
):
    first_export, second_export = (
        catalog.export_job_catalog(spark, small_data, str(tmp_path)).collect()
        for _ in range(2)
    )
    assert_same_rows(second_export, first_export)
    assert spark.read.json(str(tmp_path / "job_catalog")).count() == len(first_export)
    for program_type, omitted_field in (("dw", "tbl_nm"), ("dm", "target_table")):
        text = "".join(
            path.read_text("utf-8")
            for path in tmp_path.glob(f"job_catalog/*={program_type}/*.json")
        )
        assert not text.isascii() and "\\u" not in text and omitted_field not in text


def test_query_parameters_are_bound_as_literals_and_required(
    spark, small_data, tmp_path
):
    sql = (
        BYTE_ORDER_MARK
        + "SELECT :name AS `이름`, count(*) FROM IDENTIFIER(:source) WHERE side = :name;\n"
    )
    script_path = write_files(tmp_path, {"query.sql": sql}) + "/query.sql"
    sql_injection = "x' OR '1'='1"
    assert_same_rows(
        catalog.parameterized_query(
            spark, small_data, script_path, name=sql_injection, source="slip_extracts"
        ),
        [(sql_injection, 0)],
    )
    with pytest.raises(MissingParameterError, match="name"):
        catalog.parameterized_query(
            spark, small_data, script_path, source="slip_extracts"
        )


def test_parameterized_query_leaves_temp_views_unchanged(spark, small_data):
    spark.range(3).createTempView("slip_extracts")
    try:
        assert catalog.parameterized_query(spark, small_data).count() > 0
        assert spark.table("slip_extracts").count() == 3
        assert not spark.catalog.dropTempView("bill_lines")
    finally:
        spark.catalog.dropTempView("slip_extracts")


def test_audit_checks_scripts_against_job_parameters(spark, tmp_path):
    control_lines = [
        "mid,pgm_id,job_seq",
        "bill,bill/ok.sql,",
        "bm,ok.sql,1",
        "bill,typo.sql,1",
        "bill,later.sql,1",
    ]
    scripts = [
        ("ok.sql", "SELECT :outdated"),
        ("ok.sql", "SELECT :job_seq, ':text', 1::int -- :comment"),
        ("typo.sql", "SELECT :Job_seq, :standard_date, :day"),
        ("later.sql", "/* to do */ ;"),
    ]
    data_dir = write_inputs(
        tmp_path,
        control_lines=[
            {"line_id": n, "file_id": 1, "list_type": "dw", "line_text": line}
            for n, line in enumerate(control_lines)
        ],
        job_scripts=records(
            "script_id file_name script_text",
            [(n, *row) for n, row in enumerate(scripts)],
            folder="dw",
        ),
    )
    assert_same_rows(
        catalog.audit_job_scripts(spark, data_dir).drop("program_type", "pgm_id"),
        [
            (1, 1, "ready", "", "job_seq"),
            (2, None, "missing", "", ""),
            (3, 2, "unbound", "Job_seq,day", ""),
            (4, 3, "empty", "", ""),
        ],
    )
