import random
import re
from itertools import combinations

import pytest
import xxhash

from tallyhouse.llm import simhash
from tests.support import assert_same_rows, make_df


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        f"{xxhash.xxh64(' '.join(words[i : i + shingle_size]).encode(), seed=42).intdigest():064b}"
        for i in starts
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(hashes)]
            for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def reference_groups(rows: list[tuple], max_distance: int) -> list[int]:
    fingerprints, groups = [reference_fingerprint(text) for _, text in rows], [
        doc_id for doc_id, _ in rows
    ]
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance:
            merged = {groups[a], groups[b]}
            groups = [min(merged) if group in merged else group for group in groups]
    return groups


@pytest.mark.parametrize(
    ("distance", "segment_bits"), [(0, 2), (1, 8), (2, 2), (2, 32), (3, 4), (4, 8)]
)
def test_near_duplicate_pairs_match_brute_force(spark, distance, segment_bits):
    rng, values = random.Random(distance), set()
    for base_fingerprint in (
        0,
        2**64 - 1,
        2**63,
        *(rng.getrandbits(64) for _ in range(8)),
    ):
        bits = [0, 1, 2, 3, 31, 32, 62, 63, rng.randrange(4, 30)]
        values |= {
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(5)))
            for _ in range(30)
        }
    signed_values = sorted(value - (value >> 63 << 64) for value in values)
    expected = [
        (a, b)
        for a, b in combinations(signed_values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    fingerprints_df = make_df(
        spark, "fingerprint long", [(value,) for value in signed_values]
    )
    assert_same_rows(
        simhash.find_near_duplicate_pairs(fingerprints_df, distance, segment_bits),
        expected,
    )
