"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library."""

import json
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tallyhouse.sources.folders import Folder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The format maps each byte to a visible character: itself if already visible, else the next code point from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
BYTE_TO_UNICODE = {byte: byte for byte in range(256)} | {
    byte: 256 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)
}


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """Read tokenizer JSON from a local file, a URI that Spark can read, or the default file in $TOKENIZER_DIR."""
    path = str(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    return (
        Folder(spark, path if ":/" in path else f"file:{os.path.abspath(path)}")
        .read_bytes()
        .decode()
    )


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. ``tokens`` maps each id to its bytes, and ``merges`` each rank to (left, right, merged) ids."""

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    merges: np.ndarray
    special_ids: dict[bytes, int]

    @classmethod
    def from_json(cls, tokenizer_json: str) -> "Vocabulary":
        """Parse tokenizer JSON. Raise ``ValueError`` for anything beyond plain byte-level BPE to avoid misparsing it."""
        tokenizer = json.loads(tokenizer_json)
        _validate_tokenizer(tokenizer)
        vocab = tokenizer["model"]["vocab"]
        special_ids = {
            token["content"].encode(): token["id"]
            for token in tokenizer["added_tokens"]
        }
        unicode_to_byte = {
            code_point: byte for byte, code_point in BYTE_TO_UNICODE.items()
        }
        tokens = {token_id: content for content, token_id in special_ids.items()}
        tokens |= {
            i: token.translate(unicode_to_byte).encode("latin-1")
            for token, i in vocab.items()
            if i not in tokens
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in tokenizer["model"]["merges"]
        )
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3)

        ranks = np.arange(len(merges))
        creation_ranks = np.full(max(tokens) + 1, -1)
        np.maximum.at(creation_ranks, merges[:, 2], ranks)
        if (creation_ranks[merges[:, :2]] >= ranks[:, None]).any():
            raise ValueError(
                "a merge uses a token that a later merge makes, so ranks cannot be applied in order"
            )
        return cls(
            pa.array(
                [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
                pa.binary(),
            ),
            np.array(
                [vocab[chr(BYTE_TO_UNICODE[byte])] for byte in range(256)], np.int32
            ),
            merges,
            special_ids,
        )


def _validate_tokenizer(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_options = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in tokenizer["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE without normalizer, prefix space, dropout or word marks is supported"
        )
