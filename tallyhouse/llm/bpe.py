"""Byte-level BPE encoding and decoding.

Instead of merging word by word, each task stores its partition's distinct pieces (pre-tokens) as one linked list of
symbols and indexes the positions of every mergeable pair. Merges are then applied in ascending rank order, each
vectorized across all its positions. Large partitions are processed in blocks to bound memory, which cannot change
the result because merges never cross piece boundaries. There is no shuffle; only the vocabulary is broadcast.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tallyhouse.llm.arrays import (
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    flat_lists,
)
from tallyhouse.llm.documents import sanitize_text
from tallyhouse.llm.pieces import encode_by_pieces
from tallyhouse.llm.tasks import with_computed_columns
from tallyhouse.llm.vocabulary import Vocabulary

# The cost per merge rank is mostly fixed overhead, so use larger blocks than usual to amortize it.
INDEX_BLOCK_BYTES = 14 << 20

_NONE = -1


def with_token_ids(
    docs: DataFrame,
    vocabulary: Vocabulary,
    round_trip: bool = False,
    block_bytes: int = INDEX_BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each text and add ``n_tokens`` and ``token_ids`` (packed as little-endian uint32).

    The ids match the ``tokenizers`` library with no special tokens added. A special token appearing literally in the
    text gets its own id, and identical pairs merge leftmost first. ``round_trip=True`` also adds the ``decoded``
    column of ``with_decoded_text``, without sending the ids to a second Python worker.

    Null or empty text produces no ids. Each row is encoded independently, with no truncation or deduplication. Other
    columns pass through unless they share a name with an output column. Empty input produces an empty DataFrame.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array) -> Iterator[list]:
        vocab = broadcast_vocab.value
        for ids in encode_by_pieces(
            texts, vocab.special_ids, lambda pieces: PairIndex(pieces, vocab).merged()
        ):
            packed_ids = pack_ids(*flat_lists(ids))
            yield [
                pc.list_value_length(ids),
                packed_ids,
                *([_decode_packed_ids(packed_ids, vocab.tokens)] if round_trip else []),
            ]

    schema = "n_tokens long, token_ids binary" + (
        ", decoded string" if round_trip else ""
    )
    return with_computed_columns(docs, [sanitize_text()], encode, schema, block_bytes)


def with_decoded_text(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode packed ``token_ids``, including special tokens, into a ``decoded`` column.

    Null ids decode to an empty string. Unknown ids are skipped, and invalid UTF-8 becomes replacement characters.
    """
    broadcast_tokens = df.sparkSession.sparkContext.broadcast(vocabulary.tokens)
    packed_ids = coalesce("token_ids", lit(b""))
    return with_computed_columns(
        df,
        [packed_ids],
        lambda ids: [_decode_packed_ids(ids, broadcast_tokens.value)],
        "decoded string",
    )


def _decode_packed_ids(packed_ids: pa.Array, tokens: pa.BinaryArray) -> list[str]:
    ids, offsets = unpack_ids(packed_ids)
    data, token_offsets = flatten_bytes(
        tokens.take(pa.array(ids, mask=ids >= len(tokens)))
    )
    return [
        text.decode(errors="replace")
        for text in unflatten_bytes(data, token_offsets[offsets]).to_pylist()
    ]


def pack_ids(
    ids: np.ndarray, offsets: np.ndarray, dtype: str = "<u4"
) -> pa.BinaryArray:
    """Pack each document's ids into one binary value, which Spark transfers much faster than an integer array."""
    return unflatten_bytes(ids.astype(dtype), offsets * np.dtype(dtype).itemsize)


def unpack_ids(
    packed_ids: pa.Array, dtype: str = "<u4"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened ids and per-document offsets. Inverse of ``pack_ids``."""
    data, offsets = flatten_bytes(packed_ids)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


class PairIndex:
    """A doubly linked list of the pieces' symbols, with an index from merge rank to pair start positions.

    Each merge indexes the new pairs it creates. Positions it invalidates stay in the index and are filtered out
    lazily when their rank is processed.
    """

    def __init__(self, pieces: pa.BinaryArray, vocabulary: Vocabulary):
        data, self._offsets = flatten_bytes(pieces)
        self._merges = vocabulary.merges
        pair_keys = _pack_pair_keys(self._merges[:, 0], self._merges[:, 1])
        self._ranks = np.argsort(pair_keys)
        self._pairs = np.append(pair_keys[self._ranks], np.iinfo(np.int64).max)

        self._symbols = vocabulary.byte_ids[data]
        self._next = np.arange(1, len(data) + 1, dtype=np.int32)
        self._previous = self._next - 2
        self._next[self._offsets[1:] - 1] = self._previous[self._offsets[:-1]] = _NONE

        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        starts = np.flatnonzero(self._next != _NONE).astype(np.int32)
        for chunk in np.array_split(starts, 1 + len(starts) // 250_000):
            self._enter(chunk)

    def merged(self) -> pa.ListArray:
        """Apply all matching merges in rank order and return the token ids of each piece."""
        while self._active:
            self._apply(heapq.heappop(self._active))
        remaining = np.flatnonzero(self._symbols != _NONE)
        return unflatten_lists(
            self._symbols[remaining], np.searchsorted(remaining, self._offsets)
        )

    def _apply(self, rank: int) -> None:
        left_id, right_id, merged_id = self._merges[rank].tolist()
        symbols = self._symbols
        left_pos = np.concatenate(self._positions.pop(rank), dtype=np.intp)
        right_pos = self._next[left_pos]
        left_pos = left_pos[
            (symbols[left_pos] == left_id)
            & (right_pos != _NONE)
            & (symbols[right_pos] == right_id)
        ]
        if not len(left_pos):
            return
        if left_id == right_id:
            left_pos = self._without_overlaps(np.sort(left_pos))
        right_pos = self._next[left_pos]
        next_pos = self._next[right_pos]
        symbols[left_pos], symbols[right_pos] = merged_id, _NONE
        self._next[left_pos] = next_pos
        # For adjacent merges, the first has just removed the second's predecessor and will index the new pair itself.
        prev_pos = self._previous[left_pos]
        prev_pos = prev_pos[(prev_pos != _NONE) & (symbols[prev_pos] != _NONE)]
        has_next = next_pos != _NONE
        self._previous[next_pos[has_next]] = left_pos[has_next]
        self._enter(np.concatenate([prev_pos, left_pos[has_next]], dtype=np.int32))

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated symbol, keeping every other pair from the left."""
        indices = np.arange(len(starts))
        overlaps_previous = np.append(False, self._next[starts[:-1]] == starts[1:])
        return starts[
            (indices - np.maximum.accumulate(np.where(overlaps_previous, 0, indices)))
            % 2
            == 0
        ]

    def _enter(self, starts: np.ndarray) -> None:
        """Index the pairs at ``starts`` by merge rank, skipping pairs that have no merge rule."""
        if not len(starts):
            return
        pair_keys = _pack_pair_keys(
            self._symbols[starts], self._symbols[self._next[starts]]
        )
        order = pair_keys.argsort()
        pair_keys = pair_keys[order]
        starts = starts[order]
        bounds = np.concatenate(
            [[0], (pair_keys[1:] != pair_keys[:-1]).nonzero()[0] + 1, [len(pair_keys)]]
        )
        distinct_keys = pair_keys[bounds[:-1]]
        lookup_indices = self._pairs.searchsorted(distinct_keys)
        mergeable = (self._pairs[lookup_indices] == distinct_keys).nonzero()[0]
        ranks = self._ranks[lookup_indices[mergeable]]
        group_starts = bounds[mergeable]
        group_ends = bounds[mergeable + 1]
        for rank, group_start, group_end in zip(
            ranks.tolist(), group_starts.tolist(), group_ends.tolist(), strict=True
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(starts[group_start:group_end])


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
