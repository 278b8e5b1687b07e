"""Batch jobs for billing lines, account headers and the credit ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyhouse.functions.times import timestamp_ntz_literal
from tallyhouse.operators import billing
from tallyhouse.operators.billing import ITEM_KEY, STATUS_COLUMNS
from tallyhouse.operators.skew import partitioned_join
from tallyhouse.plans.defaults import NEW_BATCH_FROM
from tallyhouse.plans.item_tables import ItemStatusStore
from tallyhouse.sources.folders import resolve_output_folder
from tallyhouse.sources.inputs import read_input, read_inputs
from tallyhouse.sources.published import ReplaceTable


def billing_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the bill item status table: member, last installment, fully-paid flag and hold code."""
    table = ReplaceTable(resolve_output_folder(spark, out_dir) / "bill_item_status")
    return table.store(billing.billing_rollup(*_read_billing_tables(spark, data_dir)))


def billing_rollup_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_load_before: str = NEW_BATCH_FROM,
) -> DataFrame:
    """Incrementally refresh item status from new and late-arriving lines, and return each item with its change type.

    If the table does not exist, run an initial load first from the lines loaded before ``first_load_before``.
    """
    lines, headers, credit = _read_billing_tables(spark, data_dir)
    lookups = billing.aggregate_account_terms(headers), billing.get_billable_items(
        credit
    )
    status_store = ItemStatusStore(resolve_output_folder(spark, out_dir))
    if not status_store.totals.batches():
        status_store.refresh(
            lines.filter(col("loaded_at") < timestamp_ntz_literal(first_load_before)),
            *lookups
        )
    batch_id = status_store.refresh(lines, *lookups)
    action = when(col("changed_in") == batch_id, col("action")).otherwise("unchanged")
    return status_store.totals.read().select(
        *ITEM_KEY, *STATUS_COLUMNS, action.alias("action")
    )


def billing_member_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paid, open and not-yet-due bill items per member."""
    return billing.summarize_member_status(
        billing.billing_rollup(*_read_billing_tables(spark, data_dir))
    )


def billing_line_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all lines by due month and disposition: included in the rollup, or the reason for exclusion."""
    return billing.summarize_line_disposition(*_read_billing_tables(spark, data_dir))


def billing_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-account fan-out from joining lines to credit items on the bill number alone."""
    return billing.compute_join_fanout(*_read_billing_tables(spark, data_dir))


def flag_billing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rollup's input lines with the flags that explain each item's status."""
    lines, headers, credit = _read_billing_tables(spark, data_dir)
    billable_lines = partitioned_join(
        lines, billing.get_billable_items(credit), ITEM_KEY
    )
    flagged = billing.flag_billing_lines(
        billing.join_billing_header(
            billable_lines, billing.aggregate_account_terms(headers)
        )
    )
    flag_columns = [
        "header_count",
        "scheduled",
        "reached_by_any",
        "reached_by_all",
        "in_time",
    ]
    return flagged.select(
        *ITEM_KEY, "installment_no", "due_date", "paid", *flag_columns
    )


def live_credit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct keys of billable credit items."""
    return billing.get_active_credit_keys(read_input(spark, data_dir, "credit_items"))


def unbilled_credit_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active credit items that have no matching non-deleted billing line."""
    return billing.find_unbilled_credit_items(
        *read_inputs(spark, data_dir, "credit_items", "bill_lines")
    )


def approx_profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct members and items per month, as a cheap check before an exact profile."""
    return billing.estimate_distinct(read_input(spark, data_dir, "bill_lines"))


def _read_billing_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "bill_lines", "bill_headers", "credit_items")
