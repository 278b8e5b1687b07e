import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException

from tallyhouse.llm import sharding
from tests.support import assert_same_rows, make_df


def assert_balanced_and_contiguous(rows, num_shards: int, tolerance: float) -> None:
    sizes, slots = Counter(), defaultdict(list)
    for row in rows:
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert sorted(sizes) == list(range(num_shards))
    assert all(
        abs(size * num_shards / sizes.total() - 1) <= tolerance
        for size in sizes.values()
    ), sizes
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


def test_write_shards_preserves_other_columns_for_duplicate_id_and_text(
    spark, tmp_path
):
    metadata = [
        ("web", None),
        ("web", None),
        (None, "web"),
        ("null", "web"),
        ("books", "de"),
    ]
    rows = [(doc_id, "same", *values) for doc_id in (None, 1) for values in metadata]
    docs = make_df(
        spark, "doc_id long, text string, source string, `lang.code` string", rows
    )
    assignment = sharding.assign_shards(docs, 2)
    sharding.write_shards(docs, assignment, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df.drop("shard", "slot"), rows)
    assert written_df.select("shard", "slot").distinct().count() == len(rows)
    with pytest.raises(PySparkException, match="other rows or columns"):
        sharding.write_shards(docs.drop("source"), assignment, str(tmp_path / "other"))
