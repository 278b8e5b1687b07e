import struct
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.huffman import BLOCK_IDS, HuffmanCode, compute_code_lengths


@settings(deadline=None)
@given(st.lists(st.integers(1, 200), min_size=1, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = compute_code_lengths(np.array([0, *counts]), max_bits).tolist()
    codes = [
        code
        for code in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**n for n in code) <= 1
    ]
    assert lengths[0] == 0 and tuple(lengths[1:]) in codes
    assert np.dot(lengths[1:], counts) == (np.array(codes) @ counts).min()


def test_codes_are_canonical():
    streams, _ = HuffmanCode(np.array([3, 1, 0, 3, 2])).encode(
        np.array([1, 4, 0, 3]), np.array([0, 4])
    )
    assert streams.to_pylist() == [bytes([0b0_10_110_11, 0b1_0000000])]
    with pytest.raises(ValueError, match="cannot be given codes"):
        compute_code_lengths(np.ones(9, int), 3)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255, 256, 257, 900]), min_size=1),
    st.integers(5, 22),
    st.randoms(),
)
def test_encode_decode_round_trip(sizes, max_bits, rng):
    vocab_size = rng.choice([1, 2, 30])
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(vocab_size), max_bits))
    ids = np.random.default_rng(max_bits).integers(vocab_size, size=sum(sizes))
    assert code.lengths.max() <= max_bits
    assert np.array_equal(
        code.decode(*code.encode(ids, lengths_to_offsets(sizes)), np.array(sizes)), ids
    )


def test_block_decodes_independently_of_preceding_bytes():
    ids = np.random.default_rng(0).geometric(0.1, 3 * BLOCK_IDS)
    code = HuffmanCode(compute_code_lengths(np.bincount(ids), 12))
    (stream,), (checkpoints,) = (
        array.to_pylist() for array in code.encode(ids, np.array([0, len(ids)]))
    )
    # Zero out the preceding blocks to verify that decoding does not depend on them.
    zeroed_stream = bytes(checkpoints[2] // 8) + stream[checkpoints[2] // 8 :]
    decoded = code.decode(
        pa.array([zeroed_stream]), pa.array([checkpoints[2:]]), np.array([BLOCK_IDS])
    )
    assert np.array_equal(decoded, ids[2 * BLOCK_IDS :])
