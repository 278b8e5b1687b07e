from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest

from tallyhouse import cli
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.published import ReplaceTable


def test_help_lists_every_job(capsys):
    assert cli.main(["--help"]) == cli.SUCCEEDED
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.JOBS)


def test_docs_have_section_for_every_job():
    lines = (
        (Path(__file__).parents[1] / "docs" / "jobs.md")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    assert {
        line.removeprefix("### ") for line in lines if line.startswith("### ")
    } == set(cli.JOBS)


@pytest.mark.parametrize(
    "argv",
    [
        ["no_such_job"],
        ["billing_rollup"],
        ["job_launch_plan", "data_dir=x", "--mid", "bill"],
        ["job_launch_plan", "data_dir=x", "=bill"],
        ["billing_rollup", "data_dir=x", "typo=1"],
        ["retain_recent", "data_dir=x", "days=many"],
        ["validation_snapshot_flat", "data_dir=x"],
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(argv, capsys):
    assert cli.main(argv) == cli.MISUSED
    assert "usage:" in capsys.readouterr().err


def test_arguments_are_cast_to_parameter_types():
    def parse_job_args(job_name: str, token: str):
        return cli.parse_arguments(cli.JOBS[job_name], ["data_dir=a=b", token])[0]

    with mock.patch.object(
        cli, "business_clock", return_value=datetime(2030, 1, 2, 3, 4, 5, 6)
    ):
        assert parse_job_args("retain_recent", "days=3") == {
            "data_dir": "a=b",
            "days": 3,
            "as_of": "2030-01-02",
        }
        assert (
            parse_job_args("stalled_runs", "silent_hours=1")["as_of"]
            == "2030-01-02T03:04:05"
        )
    assert parse_job_args("with_audit_stamps", "out_dir=x")["as_of"] == "now"
    assert parse_job_args("compare_extracts", "exclude=a,b")["exclude"] == ("a", "b")
    assert parse_job_args("slice_byte_fields", 'layout={"rest": [3, null]}')[
        "layout"
    ] == {"rest": [3, None]}


def test_query_result_is_written_under_job_name(spark, small_data, tmp_path):
    assert (
        cli.main(
            [
                "preview_table",
                f"data_dir={small_data}",
                f"out_dir={tmp_path}",
                "count=2",
            ]
        )
        == cli.SUCCEEDED
    )
    assert ReplaceTable(Folder(spark, tmp_path / "preview_table")).read().count() == 4
