"""Pre-tokenize a block of texts into the pieces that byte-level BPE encodes independently.

A piece is a special token, an English contraction, a run of whitespace, or a run of letters, digits or other
characters with an optional leading space. Most pieces in a block are duplicates, so each is encoded only once.
"""

import re
from collections.abc import Callable, Collection, Iterator, Mapping
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.arrays import unflatten_bytes, unflatten_lists, flatten_bytes
from tallyhouse.llm.tasks import iter_blocks

_PART_BYTES = 512 << 10
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")

# One sample character per class: whitespace, letter, number and other.
_CLASS_SAMPLES = "\na1!"
_WHITESPACE_CLASS = 0


def encode_by_pieces(
    texts: pa.Array,
    special_ids: Mapping[bytes, int],
    encode: Callable[[pa.BinaryArray], pa.ListArray],
) -> Iterator[pa.ListArray]:
    """Yield the token ids of each text, given a function that encodes distinct non-special pieces.

    Splitting and token ids need many times the memory of the input text, so both steps run in small batches.
    """
    batches = [
        split_pieces(batch[0], special_ids)
        for batch in iter_blocks([pa.record_batch([texts], ["text"])], _PART_BYTES)
    ]
    dictionary_chunks = (
        pa.chunked_array(pieces for pieces, _ in batches).dictionary_encode().chunks
    )
    distinct_pieces = (
        dictionary_chunks[0].dictionary
        if dictionary_chunks
        else pa.array([], pa.binary())
    )
    ids_by_piece = encode(distinct_pieces)
    special_indices = pc.index_in(
        distinct_pieces, pa.array(list(special_ids), pa.binary())
    )
    if special_indices.null_count < len(special_indices):
        ids_by_piece = pc.coalesce(
            pa.array(
                [[token_id] for token_id in special_ids.values()], ids_by_piece.type
            ).take(special_indices),
            ids_by_piece,
        )
    piece_indices = pa.chunked_array(
        [chunk.indices for chunk in dictionary_chunks], pa.int32()
    )
    for pieces, text_offsets in batches:
        token_ids = ids_by_piece.take(piece_indices[: len(pieces)].combine_chunks())
        piece_indices = piece_indices[len(pieces) :]
        yield unflatten_lists(
            token_ids.values, token_ids.offsets.to_numpy()[text_offsets]
        )


def split_pieces(
    texts: pa.Array, special_tokens: Collection[bytes]
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the pieces of all texts as a flat array, along with each text's offset into that array."""
    data, offsets = flatten_bytes(texts)
    content = data.tobytes()
    special_spans = _find_special_token_spans(content, offsets, special_tokens)
    # Pieces never cross a text or special token boundary.
    boundaries = np.union1d(offsets, np.array(special_spans, np.int32))
    classes = _classify_bytes(content)
    is_start = np.ones(len(data) + 1, bool)
    is_start[1:-1] = classes[1:] != classes[:-1]

    # Split off the last whitespace character before non-whitespace. If it is a space, attach it to the next piece.
    is_whitespace = classes == _WHITESPACE_CLASS
    follows_whitespace = np.zeros_like(is_start)
    follows_whitespace[1:-1] = is_whitespace[:-1] & ~is_whitespace[1:]
    follows_whitespace[boundaries] = False
    last_whitespace = np.flatnonzero(follows_whitespace) - 1
    is_start[last_whitespace + 1] = data[last_whitespace] != 0x20
    while (is_continuation := (data[last_whitespace] & 0xC0) == 0x80).any():
        last_whitespace[is_continuation] -= 1
    is_start[last_whitespace] = True
    is_start[boundaries] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    next_boundaries = boundaries[np.searchsorted(boundaries, apostrophes, "right")]
    for contraction in filter(
        None,
        map(
            _CONTRACTION.match,
            [content] * len(next_boundaries),
            apostrophes,
            next_boundaries,
        ),
    ):
        is_start[contraction.start() + 1], is_start[contraction.end()] = False, True
    for start, end in special_spans:
        is_start[start + 1 : end] = False
    piece_offsets = np.flatnonzero(is_start)
    return unflatten_bytes(data, piece_offsets), np.searchsorted(piece_offsets, offsets)


def _find_special_token_spans(
    content: bytes, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> list[tuple[int, int]]:
    present_tokens = sorted(
        (token for token in special_tokens if token in content), key=len, reverse=True
    )
    if not present_tokens:
        return []
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    return [
        match.span()
        for start, end in pairwise(offsets)
        for match in pattern.finditer(content, start, end)
    ]


def _classify_bytes(content: bytes) -> np.ndarray:
    """Label each byte with the class of the UTF-8 character it belongs to."""
    ascii_classes = bytes(map(_classify_code_point, range(128))).ljust(256)
    classes = np.frombuffer(bytearray(content.translate(ascii_classes)), np.uint8)
    data = np.frombuffer(content, np.uint8)
    non_ascii_indices = np.flatnonzero(data > 0x7F)
    code_points = np.frombuffer(
        data[non_ascii_indices].tobytes().decode().encode("utf-32-le"), np.int32
    )
    counts = np.bincount(code_points)
    class_lookup = np.zeros(len(counts), np.uint8)
    class_lookup[counts > 0] = list(
        map(_classify_code_point, np.flatnonzero(counts).tolist())
    )
    classes[non_ascii_indices] = np.repeat(
        class_lookup[code_points], 2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
    )
    return classes


@cache
def _classify_code_point(code_point: int) -> int:
    """Classify a code point by probing ``tokenizers``, whose definition of a letter depends on its Unicode version."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return next(
        class_id
        for class_id, sample in enumerate(_CLASS_SAMPLES)
        if len(pre_tokenize(sample + chr(code_point))) == 1
    )
