import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators import skew
from tallyhouse.operators.billing import billing_rollup
from tallyhouse.operators.steps import deduplicate_calls
from tallyhouse.plans.log_tables import CallBatch
from tallyhouse.session import settings
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.tables import AppendTable
from tests.support import assert_same_rows, get_executed_plan, make_df, table

LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


def numbers(spark):
    return spark.range(0, 60_000, numPartitions=8)


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    skewed_df = numbers(spark).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS key", "xxhash64(id) AS value"
    )
    joined_df = skew.skew_safe_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    )
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("key").agg(F.max("value"), F.max("count"))
        )


def test_billing_rollup_uses_skew_join_for_hot_account(spark):
    lines_df = numbers(spark).selectExpr(
        "if(id % 3 = 0, 0, id div 50) AS bill_no", "xxhash64(id) AS member_no"
    )
    active_line_fields = {
        "product_code": "101",
        "mgmt_no": 1,
        "detail_code": "00",
        "deleted": 0,
        "bill_code": "00",
    }
    lines_df = lines_df.withColumns(
        {name: lit(value) for name, value in active_line_fields.items()}
    )
    lines_df = lines_df.unionByName(
        table(spark, "bill_lines", []), allowMissingColumns=True
    )
    headers_df = table(
        spark, "bill_headers", [{"bill_no": bill_no} for bill_no in range(1_200)]
    )
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        assert "skew=true" in get_executed_plan(
            billing_rollup(lines_df, headers_df, lines_df)
        )


def test_bucketed_preceding_aggregates_match_window_functions(spark):
    rng = random.Random(1)
    ids = rng.sample(range(-400_000, 400_000), 600)
    df = make_df(
        spark,
        "key string, id long, v long",
        [(rng.choice(["a", "b", None]), n, rng.choice([None, n % 9])) for n in ids],
    )
    agg_funcs = {"total": F.sum, "low": F.min, "high": F.max}
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.withColumns(
        {name: agg_func("v").over(window) for name, agg_func in agg_funcs.items()}
    ).collect()
    for bucket_id in (
        None,
        skew.range_bucket_id(df, ["id"]),
        skew.range_bucket_id(df, ["key", "id"]),
    ):
        aggregates = {
            name: (agg_func, col("v")) for name, agg_func in agg_funcs.items()
        }
        assert_same_rows(
            skew.with_preceding_aggregates(
                df, ["key"], ["id"], bucket_id, **aggregates
            ),
            expected,
        )


def test_range_buckets_preserve_order_and_split_hot_key(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, '열', string(id)) AS name", "id"
    )
    bucket_ids = [
        row[0]
        for row in skewed_df.orderBy("name", "id")
        .select(skew.range_bucket_id(skewed_df, ["name", "id"]))
        .collect()
    ]
    assert (
        bucket_ids == sorted(bucket_ids) and max(Counter(bucket_ids).values()) < 3_000
    )


def test_split_hot_keys_keeps_groups_intact(spark):
    df = make_df(spark, "key string", [("a",), ("a",), (None,), (None,), (None,)])
    regular_df, hot_df = skew.split_hot_keys(df, ["key"], 2)
    assert_same_rows(regular_df, [("a",)] * 2)
    assert_same_rows(hot_df, [(None,)] * 3)
    assert skew.split_hot_keys(df, ["key"], 3)[1] is None


def test_calls_are_deduplicated_before_shuffle(spark, small_data, tmp_path):
    calls_df = read_input(spark, small_data, "step_calls")
    log_table = AppendTable(Folder(spark, tmp_path))
    log_table.commit(calls_df.select("call_seq").limit(10))
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        for df in (
            deduplicate_calls(calls_df),
            CallBatch(calls_df).not_yet_in(log_table, deduplicate_calls(calls_df)),
        ):
            scan_stage = (
                get_executed_plan(df).partition("FileScan")[0].rpartition("Exchange")[2]
            )
            assert "WindowGroupLimit" in scan_stage
