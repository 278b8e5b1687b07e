"""Bill item rollup and related reconciliation checks.

A bill item is a purchase billed in instalment lines. The data is skewed: one corporate account can hold a large
share of all lines, so lines are only joined to lookups with unique keys or partially aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    element_at,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    substring,
    trunc,
    try_element_at,
    when,
    xxhash64,
)

from tallyhouse.functions.aggregates import aggregate_columns
from tallyhouse.functions.times import day, format_compact_month
from tallyhouse.operators.skew import partitioned_join

ITEM_KEY = ["bill_no", "product_code", "mgmt_no"]
CREDIT_KEY = [*ITEM_KEY, "detail_code"]
STATUS_COLUMNS = [
    "member_no",
    "member_seq",
    "last_installment",
    "fully_paid",
    "hold_code",
]

# Billing codes: the detail code for principal, the bill code for billable credit, the sentinel date for
# "no payment received", the hold code for an instalment that is not yet due, and the prefixes of
# products whose instalments count only once they are received or due.
PRINCIPAL = "00"
BILLABLE = "00"
NEVER_RECEIVED = "0606-06-06"
NOT_DUE = "Z"
SCHEDULED_PRODUCTS = ("2", "7", "8")

# Aggregates stored per item. They are mergeable, so incremental loads never need to reread earlier lines.
_MAX_AGG_COLUMNS = [
    "member_no",
    "member_seq",
    "last_installment",
    "agreed_months",
    "highest_paid",
]
_MIN_AGG_COLUMNS = ["hold_code"]
_SUM_AGG_COLUMNS = ["month_lines", "paid_lines", "paid_in_time"]


def is_active_line() -> Column:
    return (col("detail_code") == PRINCIPAL) & (col("deleted") == 0)


def is_active_credit() -> Column:
    return (col("bill_code") == BILLABLE) & (col("deleted") == 0)


def is_received() -> Column:
    return col("last_receipt_date") != day(NEVER_RECEIVED)


def get_active_credit_keys(credit: DataFrame) -> DataFrame:
    """Return the distinct keys of non-deleted, billable credit items."""
    return credit.filter(is_active_credit()).select(*CREDIT_KEY).distinct()


def get_billable_items(credit: DataFrame) -> DataFrame:
    """Return the distinct keys of bill items with active principal credit, dropping keys that contain a null."""
    principal = credit.filter(is_active_credit() & (col("detail_code") == PRINCIPAL))
    return principal.select(*ITEM_KEY).dropna().distinct()


def filter_billable_items(items: DataFrame, billable_items: DataFrame) -> DataFrame:
    """Filter aggregated items to those in ``billable_items``, reusing the partitioning of both inputs.

    Uses an inner join because the optimizer may push a semi join down to the much larger lines table.
    """
    return items.join(billable_items, ITEM_KEY)


def aggregate_account_terms(headers: DataFrame) -> DataFrame:
    """Aggregate headers to one row per account to avoid fan-out when joining to lines.

    Each line counts once per header. The rollup only needs the header count, the due date cutoffs for any and all
    headers, and the number of headers with a last receipt on or after each receipt date (at most one entry per day).
    """
    latest_first_window = Window.partitionBy("bill_no").orderBy(desc_nulls_last("day"))
    return (
        headers.groupBy("bill_no", col("last_receipt_date").alias("day"))
        .agg(
            count("*").alias("copies"),
            count("last_due_date").alias("dated"),
            F.min("last_due_date").alias("earliest_due"),
            F.max("last_due_date").alias("latest_due"),
        )
        .withColumn("headers", F.sum("copies").over(latest_first_window))
        .groupBy("bill_no")
        .agg(
            F.sum("copies").alias("header_count"),
            F.max("latest_due").alias("due_by_any"),
            when(F.sum("dated") == F.sum("copies"), F.min("earliest_due")).alias(
                "due_by_all"
            ),
            sort_array(
                collect_list(when(isnotnull("day"), struct("day", "headers")))
            ).alias("receipts"),
        )
    )


def join_billing_header(lines: DataFrame, account_terms: DataFrame) -> DataFrame:
    """Join lines to the output of ``aggregate_account_terms``, dropping lines without a header."""
    return partitioned_join(lines, account_terms, ["bill_no"])


def flag_billing_lines(joined_lines: DataFrame) -> DataFrame:
    """Filter to active lines and add flags derived from their account's headers.

    The ``reached_by_*`` flags mark lines that have received a payment or fallen due. ``in_time`` is the number
    of headers for which the line was either received or due by the header's last receipt date.
    """
    due_date = col("due_date")
    receipts = col("receipts")
    # Find the first receipt date on or after the due date. A lambda would disable whole-stage codegen.
    insertion_index = array_position(
        sort_array(array_append(receipts["day"], due_date)), due_date
    ).cast("int")
    next_receipt_index = when(array_size(receipts) == 1, 1).otherwise(insertion_index)
    has_next_receipt = due_date <= try_element_at(receipts, lit(-1))["day"]
    in_time_header_count = when(
        has_next_receipt, element_at(receipts, next_receipt_index)["headers"]
    ).otherwise(0)
    return joined_lines.filter(is_active_line()).withColumns(
        {
            "scheduled": substring("product_code", 1, 1).isin(*SCHEDULED_PRODUCTS),
            "reached_by_any": _null_as_false(
                is_received() | (due_date <= col("due_by_any"))
            ),
            "reached_by_all": _null_as_false(
                is_received() | (due_date <= col("due_by_all"))
            ),
            "in_time": when(is_received(), col("header_count")).otherwise(
                in_time_header_count
            ),
        }
    )


def aggregate_item_totals(lines: DataFrame, account_terms: DataFrame) -> DataFrame:
    """Aggregate lines into the per-item totals used to derive item status.

    ``last_installment`` is the highest eligible instalment. For scheduled products a line is eligible once received
    or due; for other products every line except an unpaid opening line is. ``hold_code`` is the minimum code, using
    'Z' for lines that are neither received nor due.

    Taking the minimum of a string column would force a sort aggregate over all lines. Lines are therefore
    hash-aggregated by item and hold code first, so only the few resulting rows are sorted.
    """
    installment = col("installment_no")
    paid = col("paid")
    header_count = col("header_count")
    in_time = col("in_time")
    is_reached = col("reached_by_any")
    is_unreached = ~col("reached_by_all")
    eligible_installment = (
        when(
            col("scheduled"),
            greatest(when(is_reached, installment), when(is_unreached, 0)),
        )
        .when((paid == 1) | (installment != 0), installment)
        .otherwise(0)
    )
    paid_in_time = coalesce(
        when(in_time > 0, paid * in_time), when(in_time < header_count, 0)
    )
    hold_code = least(when(is_reached, col("hold_code")), when(is_unreached, NOT_DUE))
    return (
        flag_billing_lines(join_billing_header(lines, account_terms))
        .groupBy(*ITEM_KEY, hold_code.alias("hold_code"))
        .agg(
            F.max("member_no").alias("member_no"),
            F.max("member_seq").alias("member_seq"),
            F.max(eligible_installment).alias("last_installment"),
            F.max("month_count").alias("agreed_months"),
            F.max("paid").alias("highest_paid"),
            F.sum(when(isnotnull("month_count"), header_count)).alias("month_lines"),
            F.sum(paid * header_count).alias("paid_lines"),
            F.sum(paid_in_time).alias("paid_in_time"),
        )
        .groupBy(*ITEM_KEY)
        .agg(
            *aggregate_columns(F.max, _MAX_AGG_COLUMNS),
            *aggregate_columns(F.min, _MIN_AGG_COLUMNS),
            *aggregate_columns(F.sum, _SUM_AGG_COLUMNS)
        )
    )


def with_fully_paid(totals: DataFrame) -> DataFrame:
    """Add the ``fully_paid`` flag to item totals.

    A lump sum (a single line with no agreed instalments) uses ``highest_paid``, as does an item whose paid line
    count equals its number of lines with a month count. Any other item is fully paid when the number of lines
    paid in time equals the agreed number of instalments, even if other lines are still open.
    """
    month_lines = col("month_lines")
    agreed_months = col("agreed_months")
    is_lump_sum = (month_lines == 1) & (agreed_months == 0)
    return totals.withColumn(
        "fully_paid",
        when(is_lump_sum | (month_lines == col("paid_lines")), col("highest_paid"))
        .when(agreed_months == col("paid_in_time"), 1)
        .otherwise(0),
    )


def billing_rollup(
    lines: DataFrame, headers: DataFrame, credit: DataFrame
) -> DataFrame:
    """Return one row per bill item with its member, last instalment, fully-paid flag and hold code."""
    totals = filter_billable_items(
        aggregate_item_totals(lines, aggregate_account_terms(headers)),
        get_billable_items(credit),
    )
    return with_fully_paid(totals).select(*ITEM_KEY, *STATUS_COLUMNS)


def aggregate_billable_totals(
    lines: DataFrame,
    account_terms: DataFrame,
    billable_items: DataFrame,
    complete: bool = False,
) -> DataFrame:
    """Aggregate totals for billable items. Set ``complete`` when ``lines`` contains every line of those items."""
    return filter_billable_items(
        aggregate_item_totals(lines, account_terms), billable_items
    ).withColumn("complete", lit(complete))


def merge_item_totals(
    existing_totals: DataFrame | None, incoming_totals: DataFrame
) -> DataFrame:
    """Merge existing totals into incoming ones not marked ``complete``, then add each item's status and ``action``."""
    if existing_totals is None:
        return (
            with_fully_paid(incoming_totals)
            .withColumn("action", lit("inserted"))
            .drop("complete")
        )
    before = col("before")
    status = struct(*STATUS_COLUMNS)
    base_totals = when(~col("complete"), before)
    existing_lookup = existing_totals.select(
        *ITEM_KEY,
        struct(
            *_MAX_AGG_COLUMNS,
            *_MIN_AGG_COLUMNS,
            *_SUM_AGG_COLUMNS,
            status.alias("status")
        ).alias("before")
    )
    merged_totals = incoming_totals.join(existing_lookup, ITEM_KEY, "left").withColumns(
        {name: greatest(name, base_totals[name]) for name in _MAX_AGG_COLUMNS}
        | {name: least(name, base_totals[name]) for name in _MIN_AGG_COLUMNS}
        | {
            name: coalesce(col(name) + base_totals[name], name, base_totals[name])
            for name in _SUM_AGG_COLUMNS
        }
    )
    action = (
        when(before.isNull(), "inserted")
        .when(before["status"] == status, "unchanged")
        .otherwise("updated")
    )
    return (
        with_fully_paid(merged_totals)
        .withColumn("action", action)
        .drop("before", "complete")
    )


def summarize_member_status(items: DataFrame) -> DataFrame:
    """Count each member's fully paid, open and not-yet-due items."""
    is_fully_paid = col("fully_paid").eqNullSafe(1)
    return items.groupBy("member_no").agg(
        count_distinct("bill_no").alias("bill_count"),
        count("*").alias("item_count"),
        count_if(is_fully_paid).alias("paid_items"),
        count_if(~is_fully_paid).alias("open_items"),
        count_if(col("hold_code") == NOT_DUE).alias("not_due_items"),
        F.max(when(~is_fully_paid, col("last_installment"))).alias(
            "top_open_installment"
        ),
    )


def summarize_line_disposition(
    lines: DataFrame, headers: DataFrame, credit: DataFrame
) -> DataFrame:
    """Count and sum all lines by due month and by the first reason, if any, for excluding them from the rollup."""
    accounts = headers.select("bill_no").distinct().withColumn("has_header", lit(True))
    billable_items = get_billable_items(credit).withColumn("has_credit", lit(True))
    disposition = (
        when(~col("deleted").eqNullSafe(0), "deleted")
        .when(~col("detail_code").eqNullSafe(PRINCIPAL), "other_detail")
        .when(isnull("has_header"), "no_header")
        .when(isnull("has_credit"), "no_live_credit")
        .otherwise("kept")
    )
    return (
        partitioned_join(
            partitioned_join(lines, accounts, ["bill_no"], "left"),
            billable_items,
            ITEM_KEY,
            "left",
        )
        .groupBy(
            trunc("due_date", "month").alias("due_month"),
            disposition.alias("disposition"),
        )
        .agg(
            count("*").alias("line_count"),
            count_if(is_received()).alias("received_count"),
            F.sum("amount").alias("amount"),
        )
        .withColumn("due_month", _month_label())
    )


def find_unbilled_credit_items(credit: DataFrame, lines: DataFrame) -> DataFrame:
    """Return active credit keys that match no non-deleted line, with their count of deleted lines."""
    active_credit = (
        credit.filter(is_active_credit())
        .groupBy(*CREDIT_KEY)
        .agg(count("*").alias("credit_rows"))
    )
    line_stats = lines.groupBy(*CREDIT_KEY).agg(
        count("*").alias("lines"), bool_or(col("deleted") == 0).alias("billed")
    )
    return (
        active_credit.join(line_stats, CREDIT_KEY, "left")
        .filter(~_null_as_false(col("billed")))
        .select(
            *CREDIT_KEY, "credit_rows", coalesce("lines", lit(0)).alias("dead_lines")
        )
    )


def compute_join_fanout(
    lines: DataFrame, headers: DataFrame, credit: DataFrame
) -> DataFrame:
    """Compute each account's output row count when joining credit on bill number versus the full key.

    The cardinalities are computed by multiplying counts; neither join is executed.
    """
    key_counts = (
        lines.filter(is_active_line())
        .select(*CREDIT_KEY, lit(1).alias("lines"), lit(0).alias("credited"))
        .union(credit.filter(is_active_credit()).select(*CREDIT_KEY, lit(0), lit(1)))
        .groupBy(*CREDIT_KEY)
        .agg(F.sum("lines").alias("lines"), F.max("credited").alias("credited"))
    )
    is_matched = (col("credited") == 1) & isnotnull("product_code")
    account_counts = key_counts.groupBy("bill_no").agg(
        F.sum("lines").alias("live_lines"),
        F.sum("credited").alias("credit_keys"),
        F.sum(when(is_matched, col("lines")).otherwise(0)).alias("matched_lines"),
    )
    header_rows = coalesce("count", lit(0))
    return (
        account_counts.filter(col("live_lines") > 0)
        .join(headers.groupBy("bill_no").count(), "bill_no", "left")
        .select(
            "bill_no",
            "live_lines",
            header_rows.alias("header_rows"),
            "credit_keys",
            "matched_lines",
            (col("live_lines") * header_rows * col("credit_keys")).alias(
                "rows_by_bill"
            ),
            (col("matched_lines") * header_rows).alias("rows_by_key"),
        )
    )


def estimate_distinct(lines: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Estimate distinct members and items per due month and overall; 15 bits gives about 0.6% relative error.

    The overall row merges the monthly HyperLogLog sketches, so the lines are scanned once and never shuffled.
    """
    sketches = (
        lines.groupBy(trunc("due_date", "month").alias("due_month"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("member_no", precision_bits).alias("members"),
            hll_sketch_agg(xxhash64(*ITEM_KEY), precision_bits).alias("items"),
        )
        .withColumn("due_month", explode(array(_month_label(), lit("all"))))
    )
    default_total_row = lines.sparkSession.sql(
        "SELECT 'all' AS due_month, 0L AS line_count"
    )
    return (
        sketches.unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("due_month")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("members")).alias("member_estimate"),
            hll_sketch_estimate(hll_union_agg("items")).alias("item_estimate"),
        )
    )


def _month_label() -> Column:
    return coalesce(format_compact_month(col("due_month")), lit("none"))


def _null_as_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))
