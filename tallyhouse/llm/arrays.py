"""Small helpers for the Arrow and NumPy arrays that tasks work on."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lower-cases A to Z and turns every other ASCII character but letters and digits into a space.
_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts or binary values end to end, and the offsets at which they start and the last ends."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(
    data: np.ndarray | bytes, offsets: np.ndarray, kind: pa.DataType | None = None
) -> pa.Array:
    """The inverse of ``flat_bytes``: binary values, or texts if that is the ``kind``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind or pa.binary(), len(offsets) - 1, buffers)


def flat_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists end to end, and their offsets."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), offsets - offsets[0]


def unflatten_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The inverse of ``flat_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts end to end, with A to Z in lower case, and how many each text has.

    A word is a run of ASCII letters, digits and characters beyond ASCII.
    """
    data, offsets = flatten_bytes(texts)
    spaced = pc.ascii_trim_whitespace(
        unflatten_bytes(data.tobytes().translate(_WORD_BYTES), offsets, pa.string())
    )
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(spaced, ""), None, spaced))
    return words.flatten(), pc.list_value_length(words).fill_null(0).to_numpy()
