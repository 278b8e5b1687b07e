"""Near-duplicate detection with SimHash fingerprints and a grid index over their bit counts.

Splitting a fingerprint into segments and counting the set bits in each gives a point in a grid with one axis per
segment. Flipping a bit moves the point one step along one axis, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints. A range join on the grid therefore finds every
near-duplicate pair, and an exact Hamming distance check removes the false positives.

Fingerprints are deduplicated before the join, and each has a bounded number of neighbours (2,080 within two bits).
Large groups of duplicates therefore cause neither skewed cells nor a quadratic number of edges.
"""

from functools import reduce
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    coalesce,
    col,
    count,
    every,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tallyhouse.llm.documents import row_key, sanitize_text, exclude_by_row_key
from tallyhouse.llm.tasks import (
    vectorize_text_function,
    temp_column_name,
    with_computed_columns,
)
from tallyhouse.operators.graphs import find_connected_components
from tallyhouse.operators.skew import skew_safe_join, top_n_per_group
from tallyhouse.sources.folders import materialized, temporary_folder

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# With 32 axes, two unrelated fingerprints share a cell with probability 2e-14. At 50 billion fingerprints, that is
# about one false candidate each. Wider segments shuffle fewer rows but produce far more candidate pairs.
SEGMENT_BITS = 2

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 65_535


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add each text's 64-bit SimHash ``fingerprint``: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Text with fewer than ``shingle_words`` words
    forms a single shingle. Text that is null or has no words gets fingerprint zero.
    """
    compute = vectorize_text_function(
        lambda text_bytes: (_compute_fingerprint(text_bytes, shingle_words),)
    )
    return with_computed_columns(
        docs, [sanitize_text().cast("binary")], compute, "fingerprint long"
    )


def _compute_fingerprint(text_bytes: bytes, shingle_words: int) -> int:
    words = text_bytes.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(width)), strict=False),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """Return all pairs ``low`` < ``high`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Two points are within a given distance if and only if some cell is within half that distance of both. Expanding
    each side to its neighbouring cells therefore turns the range join into an equi-join on the cell.
    """
    if max_distance < 0 or segment_bits not in (2, 4, 8, 16, 32):
        raise ValueError(
            "the distance must not be negative, and segments have 2, 4, 8, 16 or 32 bits"
        )
    points = fingerprints.select(
        "fingerprint", _grid_cell(col("fingerprint"), segment_bits).alias("cell")
    )
    low = _expand_to_neighbour_cells(
        points, (max_distance + 1) // 2, segment_bits
    ).toDF("low", "cell")
    high = _expand_to_neighbour_cells(points, max_distance // 2, segment_bits).toDF(
        "high", "cell"
    )
    hamming_distance = bit_count(col("low").bitwiseXOR(col("high")))
    # Force a sort-merge join: Spark estimates size from the far smaller pre-explode input and would broadcast.
    candidates = low.join(high.hint("merge"), "cell")
    verified = candidates.filter(
        (col("low") < col("high")) & (hamming_distance <= max_distance)
    )
    return verified.select("low", "high").distinct()


def _grid_cell(fingerprint: Column, segment_bits: int) -> Column:
    """Pack a fingerprint's grid coordinates into one long by replacing each segment with its popcount."""
    mask = (1 << segment_bits) - 1
    popcounts = (
        shiftleft(
            bit_count(shiftrightunsigned(fingerprint, shift).bitwiseAND(mask)).cast(
                "long"
            ),
            shift,
        )
        for shift in range(0, _FINGERPRINT_BITS, segment_bits)
    )
    return reduce(lambda left, right: left.bitwiseOR(right), popcounts)


def _expand_to_neighbour_cells(
    points: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Explode each point into the cells within Manhattan distance ``radius``.

    Move 0 is a no-op; the others increment and decrement each axis in turn. Moves are applied in ascending order to
    avoid generating every permutation of the same steps.
    """
    move, cell = col("move"), col("cell")
    shift = shiftright(move - 1, 1) * segment_bits
    old_coord = call_function("shiftrightunsigned", cell, shift).bitwiseAND(
        (1 << segment_bits) - 1
    )
    new_coord = old_coord + when(move == 0, 0).when(move % 2 == 1, 1).otherwise(-1)
    new_cell = cell.bitwiseXOR(
        call_function("shiftleft", old_coord.bitwiseXOR(new_coord), shift)
    )
    cells = points.withColumn("move", lit(0))
    for _ in range(radius):
        moves = cells.withColumn(
            "move", explode(sequence(move, lit(2 * _FINGERPRINT_BITS // segment_bits)))
        )
        cells = moves.filter(new_coord.between(0, segment_bits)).withColumn(
            "cell", new_cell
        )
    return cells.drop("move")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicates and return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the minimum id in the row's connected component of near-duplicate pairs.

    Null and empty texts are linked like any others, and duplicate rows are preserved. A row with a null id belongs
    to its text's group, whose ``component_id`` is null only if every member's id is null. Other columns are ignored,
    and empty input returns no rows.
    """
    grouped = _with_group_representatives(docs, shingle_words, max_distance)
    return grouped.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the minimum id in each ``find_near_duplicate_groups`` group, preserving all columns.

    Ties on id are broken by hashes of the row values, so exactly one row per group remains.
    """
    grouped = _with_group_representatives(docs, shingle_words, max_distance)
    key_stats = grouped.groupBy("key").agg(
        count("*").alias("rows"), every(expr("key = leader")).alias("leads")
    )
    duplicate_keys = materialized(key_stats.filter(~col("leads") | (col("rows") > 1)))
    retained = exclude_by_row_key(
        docs, duplicate_keys.filter(~col("leads")).select("key")
    )
    if duplicate_keys.filter("leads").isEmpty():
        return retained
    rank_column = temp_column_name()
    return top_n_per_group(
        retained, rank_column, [row_key()], [xxhash64(to_json(struct("*")))], 1
    ).drop(rank_column)


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader``, the minimum key in its group.

    The lookup tables grow with the number of duplicates, so they use sort-merge joins, which can spill to disk. A
    broadcast join would load each table entirely into one process.
    """
    keyed = docs.select(row_key().alias("key"), "text")
    df = materialized(with_fingerprint(keyed, shingle_words).drop("text"))
    with temporary_folder(docs.sparkSession) as scratch:
        fingerprints = df.groupBy("fingerprint").agg(
            F.min("key").alias("first"), count("*").alias("rows")
        )
        fingerprints = materialized(fingerprints, scratch)
        components = find_connected_components(
            find_near_duplicate_pairs(fingerprints, max_distance).toDF("node", "via")
        )
        members = (
            fingerprints.join(
                components.withColumnRenamed("node", "fingerprint").hint("merge"),
                "fingerprint",
                "left",
            )
            .filter(isnotnull("label") | (col("rows") > 1))
            .select(
                "fingerprint", "first", coalesce("label", "fingerprint").alias("label")
            )
        )
        min_keys = members.groupBy("label").agg(F.min("first").alias("leader"))
        leaders = materialized(
            skew_safe_join(members, min_keys.hint("merge"), ["label"]).select(
                "fingerprint", "leader"
            )
        )
    return df.join(leaders.hint("merge"), "fingerprint", "left").withColumn(
        "leader", coalesce("leader", "key")
    )
