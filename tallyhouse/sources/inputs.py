"""Schemas and readers for the warehouse input tables stored at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.folders import Folder
from tallyhouse.sources.formats import PARQUET

SCHEMAS = {
    "bill_lines": """
        bill_no bigint, product_code string, mgmt_no bigint, detail_code string, deleted bigint,
        member_no bigint, member_seq bigint, installment_no bigint, month_count bigint, paid bigint,
        due_date date, last_receipt_date date, hold_code string, amount bigint, loaded_at timestamp_ntz""",
    "bill_headers": "bill_no bigint, last_due_date date, last_receipt_date date",
    "credit_items": """
        bill_no bigint, product_code string, mgmt_no bigint, detail_code string, deleted bigint,
        bill_code string""",
    "step_calls": """
        call_seq bigint, program_id string, program_name string, target_table string, step_name string,
        base_date string, step_no bigint, run_start string, step_start string, step_end string,
        row_count string, error_no string, error_detail bigint, dml_kind string, round_no string,
        called_at timestamp_ntz, returned_at timestamp_ntz""",
    "meta_findings": """
        finding_id bigint, layer string, table_name string, column_name string, check_class string,
        kind string, message string, data_type string, data_length string, data_scale string""",
    "excluded_tables": "layer string, table_name string",
    "column_catalog": """
        entry_id bigint, side string, layer string, table_name string, column_name string,
        data_type string, data_length string, data_scale string""",
    "report_history": """
        base_date string, layer string, table_name string, column_name string, check_class string,
        check_type string, round_no string, description string, program_id string, param_value string,
        result_flag bigint, report string, population bigint, started_at timestamp_ntz,
        loaded_at timestamp_ntz""",
    "snapshot_history": """
        snapshot_id bigint, side string, program_name string, table_name string, stat_dt date, seq bigint,
        all_cnt bigint, stats_json string, created_at timestamp_ntz""",
    "slip_extracts": """
        slip_no bigint, side string, stat_dt date, stat_ym string, member_no bigint, merchant_name string,
        sales_amount decimal(15,2), product_amount decimal(15,2), purchase_count bigint,
        approved_text string, legacy_record string, loaded_at timestamp_ltz""",
    "control_lines": "line_id bigint, file_id bigint, list_type string, line_text string",
    "job_attributes": "application string, job_group string, job_name string, attr_name string, attr_value string",
    "job_scripts": "script_id bigint, folder string, file_name string, script_text string",
}


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a Parquet file or folder, inferring the schema if the table is not in ``SCHEMAS``."""
    return PARQUET.reader(spark, SCHEMAS.get(name)).load(input_path(data_dir, name))


def find_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Read a table with the schema inferred from its files, or return None if it does not exist."""
    path = input_path(data_dir, name)
    return spark.read.parquet(path) if Folder(spark, path).exists() else None


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_input(spark, data_dir, name) for name in names]


@contextmanager
def input_views(spark: SparkSession, data_dir: str) -> Iterator[None]:
    """Register the folder's input tables as temp views. On exit, drop them and restore any views they replaced."""
    file_names = Folder(spark, data_dir).names()
    existing_views = {
        view.viewName for view in spark.sql("SHOW VIEWS").collect() if view.isTemporary
    }
    with ExitStack() as stack:
        for name in (name for name in SCHEMAS if f"{name}.parquet" in file_names):
            if name in existing_views:
                stack.callback(spark.table(name).createOrReplaceTempView, name)
            stack.callback(spark.catalog.dropTempView, name)
            read_input(spark, data_dir, name).createOrReplaceTempView(name)
        yield
