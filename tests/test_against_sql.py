"""Check that every job with a reference SQL query matches it on generated, edge-case and empty tables."""

import importlib
import re
from functools import partial

import pytest

from tallyhouse.cli import JOBS
from tallyhouse.session import run_concurrently
from tests.support import assert_matches_sql, executed_plans, write_inputs

REFERENCE_SQL = {
    name: getattr(importlib.import_module(f"{job.__module__}_sql"), name.upper(), None)
    for name, job in JOBS.items()
}
SLOW_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|EvalPython|InPandas")


@pytest.fixture(scope="module")
def data_sets(spark, small_data, odd_data, tmp_path_factory):
    """Pair each data directory with its own Spark session so the datasets can be checked concurrently."""
    empty_data = write_inputs(tmp_path_factory.mktemp("empty"))
    return [
        (spark.newSession(), data_dir)
        for data_dir in (small_data, odd_data, empty_data)
    ]


@pytest.mark.parametrize(
    "name", [name for name, query in REFERENCE_SQL.items() if query]
)
def test_job_matches_reference_sql(spark, data_sets, name):
    def check_dataset(session, data_dir: str) -> None:
        assert_matches_sql(JOBS[name](session, data_dir), data_dir, REFERENCE_SQL[name])

    with executed_plans(spark) as plans:
        run_concurrently(
            spark, *(partial(check_dataset, *dataset) for dataset in data_sets)
        )
    assert plans and not list(filter(SLOW_OPERATORS.search, plans))
