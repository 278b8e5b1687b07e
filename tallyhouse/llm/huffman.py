"""Length-limited canonical Huffman coding, vectorized over the ids of a batch of documents.

Each document is encoded as a separate bit stream, most significant bit first and padded to a byte boundary. Its
checkpoints are the bit offsets of every ``BLOCK_IDS``-th id. The blocks between them decode independently, so a
reader can start at any checkpoint, and all blocks in a batch are decoded in lockstep with one table lookup per id.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    flat_lists,
    lengths_to_offsets,
    concat_ranges,
)

BLOCK_IDS = 256

# A code plus its offset within its first byte (up to seven bits) must fit in 32 bits.
CODE_LENGTH_LIMIT = 24


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal prefix code lengths limited to ``max_length``. Ids that never occur get length zero.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). Ties in count are broken by id.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_length <= CODE_LENGTH_LIMIT or len(used_ids) > 1 << max_length:
        raise ValueError(
            f"{len(used_ids)} ids cannot be given codes of up to {max_length} bits (1 to {CODE_LENGTH_LIMIT})"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids]
    packages = counts[:0]
    levels = []
    for _ in range(max_length):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaves))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(levels):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from per-id code lengths. Codes are assigned in order of length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint8)
        self._width = int(lengths.max(initial=1))
        self._ids = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        self._spans = 1 << (self._width - lengths[self._ids].astype(np.int64))

    @cached_property
    def _codes(self) -> np.ndarray:
        """Each id's code, left-aligned in a 64-bit integer."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ids] = lengths_to_offsets(self._spans)[:-1].astype(np.uint64) << (
            64 - self._width
        )
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table indexed by the next ``_width`` bits. Each entry is ``id << 5 | code_length``."""
        entries = np.repeat(
            (self._ids << 5 | self.lengths[self._ids]).astype(np.uint32), self._spans
        )
        return np.pad(entries, (0, (1 << self._width) - len(entries)))

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.BinaryArray, pa.ListArray]:
        """Encode the concatenated ids of all documents and return each document's bit stream and checkpoints."""
        counts = np.diff(offsets)
        lengths = self.lengths[ids]
        if not lengths.all():
            raise ValueError("an id has no code")
        # Add padding to the length of each document's last code so that the next document is byte-aligned.
        is_nonempty = counts > 0
        bit_counts = np.add.reduceat(lengths, offsets[:-1][is_nonempty], dtype=np.uint8)
        lengths[offsets[1:][is_nonempty] - 1] += -bit_counts % 8
        bit_offsets = lengths_to_offsets(lengths)

        # Codes are shorter than a 32-bit word, so at least one code starts in every word except possibly the last.
        shifted_codes = self._codes[ids] >> (bit_offsets[:-1] & 31).view(np.uint64)
        first_in_word = np.flatnonzero(np.diff(bit_offsets[:-1] >> 5, prepend=-1))
        packed_codes = np.bitwise_or.reduceat(shifted_codes, first_in_word)
        words = np.zeros(len(packed_codes) + 1, np.uint32)
        words[:-1] = packed_codes >> 32
        words[1:] |= packed_codes.astype(np.uint32)

        block_counts = -(-counts // BLOCK_IDS)
        doc_starts = np.repeat(offsets[:-1], block_counts)
        checkpoints = (
            bit_offsets[
                doc_starts
                + BLOCK_IDS * concat_ranges(np.zeros_like(block_counts), block_counts)
            ]
            - bit_offsets[doc_starts]
        )
        return unflatten_bytes(
            words.astype(">u4"), bit_offsets[offsets] >> 3
        ), unflatten_lists(checkpoints, lengths_to_offsets(block_counts))

    def decode(
        self, streams: pa.Array, checkpoints: pa.ListArray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode ``counts`` ids per document, starting at its first given checkpoint, and return them concatenated."""
        data, offsets = flatten_bytes(streams)
        flat_checkpoints, block_offsets = flat_lists(checkpoints)
        block_counts = np.diff(block_offsets)
        bit_offsets = flat_checkpoints + 8 * np.repeat(
            offsets[:-1].astype(np.int64), block_counts
        )
        remaining = np.repeat(counts, block_counts) - BLOCK_IDS * concat_ranges(
            np.zeros_like(block_counts), block_counts
        )

        # Build a four-byte window at every byte offset. Short blocks read past their end; the extra ids are discarded.
        windows = np.ndarray(
            len(data) + 1, ">u4", np.pad(data, (0, 4)), strides=1
        ).astype(np.uint32)
        steps = np.arange(min(BLOCK_IDS, remaining.max(initial=0)))
        entries = np.empty((len(steps), len(bit_offsets)), np.uint32)
        for entry in entries:
            lookahead = windows.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            entry[:] = self._table.take(lookahead >> (32 - self._width))
            bit_offsets += entry & 31
        return entries.T[steps < remaining[:, None]] >> 5
