import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyhouse.llm.documents import sanitize_text
from tallyhouse.llm.tasks import iter_blocks


@given(
    st.lists(st.lists(st.integers(0, 400), max_size=8), max_size=5), st.integers(1, 900)
)
def test_iter_blocks_preserves_rows_and_splits_at_size_limit(sizes, limit):
    batches = [
        pa.record_batch({"text": pa.array(["x" * size for size in batch], pa.string())})
        for batch in sizes
    ]
    sizes_by_block = [
        list(map(len, block["text"].to_pylist()))
        for block in iter_blocks(batches, limit)
    ]
    assert sum(sizes_by_block, []) == sum(sizes, [])
    assert all(block and sum(block[:-1]) < limit for block in sizes_by_block)


def test_sanitize_text_replaces_invalid_utf8(spark):
    # The input is intentionally invalid UTF-8.
    invalid_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert invalid_df.select(sanitize_text()).first().text == "a�b"
