"""Shard documents with balanced label propagation, co-locating linked documents while keeping shards balanced.

This follows Ugander and Backstrom, "Balanced label propagation for partitioning massive graphs" (2013). Linked
documents start in random shards. In each pass, joins count a document's neighbours per shard, and it requests a move
to the shard with the most. Requests are approved in descending order of gain, subject to shard capacity. Unlinked
documents are assigned last to balance the shards.

All row-level work uses built-in DataFrame functions. Quotas are computed from aggregates over hash buckets of
documents (the ``lot`` column). The number of buckets depends only on the number of shards.
"""

import heapq
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    crc32,
    inline,
    isnull,
    least,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    raise_error,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.text import named
from tallyhouse.llm.documents import literal_lookup_array, row_key
from tallyhouse.llm.tasks import temp_column_name
from tallyhouse.operators.skew import (
    BOUNDARIES_PER_PARTITION,
    skew_safe_join,
    with_row_number,
)
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.folders import Folder, materialized, temporary_folder

NUM_SHARDS = 8
IMBALANCE_TOLERANCE = 0.005
MAX_PASSES = 20

_MOVE_BUCKETS = 65_536
_FILL_BUCKETS_PER_SHARD = 512


def with_size(docs: DataFrame) -> DataFrame:
    """Add ``size`` (text length in bytes plus one) and the ``text_crc32`` checksum. Null text is treated as empty."""
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    return docs.withColumns(
        {
            "size": octet_length(text_bytes).cast("long") + 1,
            "text_crc32": crc32(text_bytes),
        }
    )


def assign_shards(
    docs: DataFrame,
    num_shards: int = NUM_SHARDS,
    links: DataFrame | None = None,
    imbalance_tolerance: float = IMBALANCE_TOLERANCE,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its zero-based position within that shard.

    The result also includes each row's ``key``, ``doc_id``, ``size`` and ``text_crc32``.

    ``links`` is an edge list with two id columns; by default, documents with identical text are linked. No move fills
    a shard beyond the mean size plus ``imbalance_tolerance``, so a group too large for one shard is split. Shard sizes
    differ by little more than the tolerance, unless individual documents exceed it. Slot order is pseudorandom and
    all ties are broken by id hashes, so the result is independent of partitioning.

    Null text is treated as empty. Rows with a null id have no links, rows that share a linked id move together, and
    duplicate rows each get a slot. Links to unknown ids are ignored, and empty input returns no rows. Other columns
    only feed the ``variant`` hash, which ``write_shards`` uses to distinguish rows with the same id and text.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = docs.sparkSession
    with temporary_folder(spark) as scratch:
        df = docs.select(
            row_key().alias("key"),
            col("doc_id").cast("long"),
            _hash_extra_columns(docs),
            "text",
        )
        df = materialized(with_size(df).drop("text"), scratch)
        edges = materialized(
            _symmetrize_edges(_link_duplicate_texts(df) if links is None else links),
            scratch,
        )
        capacity = (
            (df.agg(F.sum("size")).first()[0] or 0)
            / num_shards
            * (1 + imbalance_tolerance)
        )
        labels = _propagate_shard_labels(
            _build_nodes(df, edges), edges, num_shards, capacity, max_passes, scratch
        )
        sharded = _assign_remaining_rows(
            materialized(df.join(labels, "doc_id", "left")), xxhash64("key"), num_shards
        )

    slot_hash = xxhash64(lit("slot"), "key")
    slice_bits = (
        BOUNDARIES_PER_PARTITION * get_shuffle_partitions(spark) // num_shards + 1
    ).bit_length()
    order_by = [slot_hash, "key", "variant"]
    numbered = with_row_number(
        sharded, "slot", ["shard"], order_by, shiftright(slot_hash, 64 - slice_bits)
    )
    return numbered.withColumn("slot", col("slot") - 1)


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write the documents and their ``slot`` to a new Parquet dataset, partitioned by shard and sorted by slot.

    The assignment must come from the same rows and columns; the write fails on any row missing from it.
    """
    join_key = temp_column_name()
    keyed = docs.drop("shard", "slot").withColumn(
        join_key, struct(row_key().alias("key"), _hash_extra_columns(docs))
    )
    slots = assignment.select(struct("key", "variant").alias(join_key), "shard", "slot")
    shard = coalesce(
        "shard", raise_error("the assignment was made from other rows or columns")
    )
    sharded = (
        keyed.dropDuplicates([join_key])
        .join(slots, join_key, "left")
        .withColumn("shard", shard)
        .drop(join_key)
    )
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _hash_extra_columns(docs: DataFrame) -> Column:
    """Hash the output columns other than id and text. Null flags are included because hashing skips nulls."""
    extra_columns = [
        named(name)
        for name in sorted(set(docs.columns) - {"doc_id", "text", "shard", "slot"})
    ]
    hash_inputs = (
        expr
        for column in extra_columns
        for expr in (column.isNull(), column.cast("string"))
    )
    return xxhash64(lit(len(extra_columns)), *hash_inputs).alias("variant")


def _link_duplicate_texts(df: DataFrame) -> DataFrame:
    """Link documents with identical text to their minimum id. This star graph avoids enumerating all pairs."""
    text_keys = ["text_hash", "text_crc32", "size"]
    texts = df.select("doc_id", "key.text_hash", "text_crc32", "size")
    groups = texts.groupBy(*text_keys).agg(
        F.min("doc_id").alias("first"), count("*").alias("rows")
    )
    return skew_safe_join(texts, groups.filter("rows > 1"), text_keys).select(
        "doc_id", "first"
    )


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    endpoints = col("a").cast("long"), col("b").cast("long")
    directed_edges = [
        struct(src.alias("doc_id"), dst.alias("other"))
        for src, dst in (endpoints, endpoints[::-1])
    ]
    return (
        links.toDF("a", "b")
        .filter("a != b")
        .select(inline(array(*directed_edges)))
        .distinct()
    )


def _build_nodes(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each linked id with its ``size`` and ``anchor``, the minimum id among itself and its neighbours."""
    anchors = edges.groupBy("doc_id").agg(
        least(F.min("other"), "doc_id").alias("anchor")
    )
    sizes = df.groupBy("doc_id").agg(F.sum("size").alias("size"))
    return sizes.join(anchors, "doc_id").withColumn("shard", lit(None).cast("int"))


def _assign_remaining_rows(
    df: DataFrame, row_hash: Column, num_shards: int
) -> DataFrame:
    """Fill in null ``shard`` values by greedily assigning hash buckets, largest first, to the least-loaded shard."""
    num_buckets = _FILL_BUCKETS_PER_SHARD * num_shards
    bucket = when(isnull("shard"), pmod(row_hash, lit(num_buckets)).cast("int"))
    totals = (
        df.groupBy("shard", bucket.alias("lot"))
        .agg(F.sum("size").alias("size"))
        .collect()
    )
    shard_sizes = {row.shard: row.size for row in totals}
    load_heap = sorted(
        (shard_sizes.get(shard, 0), shard) for shard in range(num_shards)
    )
    shard_by_bucket = [0] * num_buckets
    for size, bucket_id in sorted(
        ((row.size, row.lot) for row in totals if row.shard is None), reverse=True
    ):
        load, shard_by_bucket[bucket_id] = load_heap[0]
        heapq.heapreplace(load_heap, (load + size, shard_by_bucket[bucket_id]))
    return df.withColumn(
        "shard",
        coalesce("shard", literal_lookup_array(shard_by_bucket)[bucket].cast("int")),
    )


def _propagate_shard_labels(
    nodes: DataFrame,
    edges: DataFrame,
    num_shards: int,
    capacity: float,
    max_passes: int,
    scratch: Folder,
) -> DataFrame:
    """Run label propagation and return each linked ``doc_id``'s ``shard`` from the pass with the smallest edge cut."""
    nodes = _assign_remaining_rows(
        materialized(nodes, scratch), xxhash64("doc_id"), num_shards
    )
    best_assignment = nodes
    best_cut = None
    stalled_passes = 0
    for pass_index in range(max_passes + 1):
        requests = materialized(
            _build_move_requests(nodes, edges, num_shards, pass_index), scratch
        )
        buckets = requests.groupBy("shard", "target", "lot").agg(
            *(F.sum(c).alias(c) for c in ("size", "gain", "cut"))
        )
        buckets = buckets.collect()
        edge_cut = sum(bucket.cut for bucket in buckets)
        if best_cut is None or edge_cut < best_cut:
            best_assignment = requests
            best_cut = edge_cut
            stalled_passes = 0
        else:
            stalled_passes += 1
        if edge_cut == 0 or stalled_passes == 3:
            break
        is_approved = (
            literal_lookup_array(_approve_moves(buckets, capacity, num_shards))[
                col("lot")
            ]
            == 1
        )
        nodes = requests.withColumn(
            "shard", when(is_approved, col("target")).otherwise(col("shard"))
        )
    return best_assignment.select("doc_id", "shard")


def _build_move_requests(
    nodes: DataFrame, edges: DataFrame, num_shards: int, pass_index: int
) -> DataFrame:
    """Return each node with its ``cut`` edge count, plus ``target``, ``gain`` and ``lot`` if it requests a move.

    Neighbours that move simultaneously may just swap shards. To limit this oscillation, a node is eligible in only
    one of every two passes, chosen at random, and never in the same pass as its anchor.
    """
    nodes = nodes.select("doc_id", "size", "anchor", "shard")
    neighbours = edges.join(
        nodes.select(col("doc_id").alias("other"), col("shard").alias("there")), "other"
    )
    candidate = struct(
        "count", xxhash64("doc_id", "there", lit(pass_index)).alias("tie"), "there"
    )
    votes = (
        neighbours.groupBy("doc_id", "there")
        .count()
        .groupBy("doc_id")
        .agg(
            map_from_entries(collect_list(struct("there", "count"))).alias("votes"),
            F.max(candidate).alias("best"),
            F.sum("count").alias("degree"),
        )
    )
    internal_degree = coalesce(col("votes")[col("shard")], lit(0))
    gain = col("best.count") - internal_degree
    random_bit = xxhash64("anchor", lit(pass_index // 2)).bitwiseAND(1)
    is_eligible = (gain > 0) & (
        (random_bit + (col("anchor") == col("doc_id")).cast("int") + pass_index) % 2
        == 0
    )
    per_pair = _buckets_per_shard_pair(num_shards)
    bucket = (col("shard") * num_shards + col("best.there")) * per_pair + pmod(
        col("best.tie"), lit(per_pair)
    )
    return nodes.join(votes, "doc_id", "left").select(
        *nodes.columns,
        coalesce(col("degree") - internal_degree, lit(0)).alias("cut"),
        when(is_eligible, col("best.there")).alias("target"),
        when(is_eligible, gain).alias("gain"),
        when(is_eligible, bucket.cast("int")).alias("lot"),
    )


def _buckets_per_shard_pair(num_shards: int) -> int:
    return max(_MOVE_BUCKETS // num_shards**2, 1)


def _approve_moves(
    buckets: Sequence[Row], capacity: float, num_shards: int
) -> list[int]:
    """Return a mask indexed by bucket id, with 1 for each approved move.

    All requests start out approved, and those with the lowest gain per byte are rejected until no shard overflows.
    This lets full shards swap documents, even though neither has room until the other's move is applied.
    """
    loads, incoming = Counter(), defaultdict(list)
    for bucket in buckets:
        loads[bucket.shard if bucket.target is None else bucket.target] += bucket.size
    for bucket in sorted(
        (b for b in buckets if b.target is not None),
        key=lambda b: (-b.gain / b.size, b.lot),
    ):
        incoming[bucket.target].append(bucket)
    pending_shards = sorted(incoming)
    while pending_shards:
        shard = pending_shards.pop()
        while loads[shard] > capacity and incoming[shard]:
            rejected = incoming[shard].pop()
            loads[shard] -= rejected.size
            loads[rejected.shard] += rejected.size
            pending_shards.append(rejected.shard)
    approved_ids = {bucket.lot for queue in incoming.values() for bucket in queue}
    return [
        int(bucket_id in approved_ids)
        for bucket_id in range(num_shards**2 * _buckets_per_shard_pair(num_shards))
    ]
