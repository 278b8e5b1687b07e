"""Test helpers for building small input tables and comparing results."""

import math
import re
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from itertools import takewhile
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.folders import Folder
from tallyhouse.sources.inputs import SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Missing fields default to null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), StructType.fromDDL(SCHEMAS[table_name])
    )


def make_df(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def records(column_names: str, rows, **defaults) -> list[dict]:
    """Convert tuples to input row dicts, filling in additional fields from ``defaults``."""
    return [
        defaults | dict(zip(column_names.split(), row, strict=True)) for row in rows
    ]


def make_step_call(
    call_seq: int,
    step_no: int = 1,
    rows: int | None = None,
    error_no: str | None = None,
    **overrides,
) -> dict:
    """Build a valid insert step call. All calls belong to the same run unless changed by ``overrides``."""
    return {
        "call_seq": call_seq,
        "program_id": "WCSAA_1",
        "target_table": "DW.T",
        "base_date": "20260101",
        "step_no": step_no,
        "run_start": "20260101000000",
        "row_count": None if rows is None else str(rows),
        "error_no": error_no,
        "dml_kind": "I",
        "called_at": datetime(2026, 1, 1),
    } | overrides


@contextmanager
def stop_at_commit(table_name: str, batch: int, published: bool = False):
    """Inject and expect a failure just before the table's batch is committed, or just after if ``published``."""
    original_move_to = Folder.move_to

    def failing_move_to(source: Folder, target: Folder) -> None:
        should_fail = re.search(f"/{table_name}/(batch=|version-){batch}$", target.path)
        if published or not should_fail:
            original_move_to(source, target)
        if should_fail:
            raise OSError("simulated stop")

    with mock.patch.object(Folder, "move_to", failing_move_to), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield


@contextmanager
def executed_plans(spark: SparkSession):
    """Yield a list that is populated on exit with the physical plans of all queries and writes run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def iter_latest_executions():
        listener_bus.waitUntilEmpty()
        executions = status_store.executionsList().reverseIterator()
        while executions.hasNext():
            yield executions.next()

    plans = []
    baseline_id = next(
        (execution.executionId() for execution in iter_latest_executions()), -1
    )
    yield plans
    plans += [
        query.physicalPlanDescription()
        for query in takewhile(
            lambda e: e.executionId() > baseline_id, iter_latest_executions()
        )
    ]


def count_input_scans(plans: list[str], path_suffix: str) -> int:
    """Count distinct scans of paths ending in ``path_suffix`` per plan, summed across ``executed_plans``."""
    scans_by_plan = (
        re.findall(
            rf"Output .*\nBatched: .*\nLocation: .*{re.escape(path_suffix)}]", plan
        )
        for plan in plans
    )
    return sum(len(set(matches)) for matches in scans_by_plan)


def get_join_strategies(plans: list[str], join_key: str) -> set[str]:
    """Return the planned or executed join strategies for ``join_key`` in the ``executed_plans`` output."""
    return set(
        re.findall(rf"\) (\w+Join).*\nLeft keys .*\b{join_key}#", "\n".join(plans))
    )


def write_file(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Unspecified tables are empty."""
    for table_name in SCHEMAS:
        write_file(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def run_sql(data_dir: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        result = conn.sql(query)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = actual - expected
    missing = expected - actual
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus, such as {sorted(unexpected, key=str)[:3]}\n"
        f"{missing.total()} missing, such as {sorted(missing, key=str)[:3]}"
    )


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the schema and rows match the DuckDB query result. Only doubles are compared with a tolerance."""
    columns, expected = run_sql(data_dir, query)
    assert df.dtypes == columns, f"{df.dtypes}\n{columns}"
    double_indices = [
        index for index, (_, dtype) in enumerate(columns) if dtype == "double"
    ]

    def mask_doubles(row):
        return tuple(
            value is None if index in double_indices else value
            for index, value in enumerate(row)
        )

    actual = df.collect()
    assert_same_rows(map(mask_doubles, actual), map(mask_doubles, expected))
    if double_indices:
        for actual_row, expected_row in zip(
            *(
                sorted(rows, key=lambda row: str(mask_doubles(row)))
                for rows in (actual, expected)
            )
        ):
            assert all(
                math.isclose(
                    actual_row[i] or 0, expected_row[i] or 0, rel_tol=1e-9, abs_tol=1e-9
                )
                for i in double_indices
            )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
