"""Read and write token ids compressed with a single corpus-wide Huffman code.

A token folder holds two Parquet tables, so it works on any storage Spark can write to and task retries leave no
partial output:

- ``code``: the canonical code ``length`` of each ``token_id``, which is all a reader needs to rebuild the code.
- ``streams``: one row per document with its ``doc_id``, global token offset ``start``, ``n_tokens``, and the ``stream``
  and ``checkpoints`` described in ``huffman``. Reading the files in name order yields the documents in id order.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    unflatten_lists,
    flatten_bytes,
    flat_lists,
    lengths_to_offsets,
)
from tallyhouse.llm.bpe import pack_ids, unpack_ids
from tallyhouse.llm.documents import literal_lookup_array, sanitize_text
from tallyhouse.llm.huffman import HuffmanCode, compute_code_lengths
from tallyhouse.llm.pieces import encode_by_pieces
from tallyhouse.llm.tasks import distributed_bincount, with_computed_columns
from tallyhouse.llm.vocabulary import BYTE_TO_UNICODE, Vocabulary
from tallyhouse.operators.skew import range_partition_id
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.folders import Folder, materialized, temporary_folder

END_ID = 0
MAX_CODE_LENGTH = 20

# Larger blocks have a higher share of duplicate pieces, which only need to be tokenized once.
_TOKENIZE_BLOCK_BYTES = 14 << 20
_PIECES_PER_CALL = 500

_CODE_SCHEMA = "token_id int, length int"
_STREAMS_SCHEMA = (
    "doc_id long, start long, n_tokens long, checkpoints array<long>, stream binary"
)
_SORT_COLUMNS = ("doc_id", "tie")


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int = END_ID,
    max_code_length: int = MAX_CODE_LENGTH,
) -> None:
    """Tokenize every text with the ``tokenizers`` library, append ``end_id``, and write a new token folder.

    Texts are tokenized once and Huffman-encoded before sorting, so only the compressed streams are shuffled. Null or
    empty text produces just ``end_id``. Null ids sort first, ties on id are broken by a hash of the text, and
    duplicate rows are preserved. Other columns are ignored, and empty input produces a folder with no documents.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    vocab_size = max(len(Vocabulary.from_json(tokenizer_json).tokens), end_id + 1)
    dtype = "<u2" if vocab_size <= 1 << 16 else "<u4"
    with temporary_folder(spark) as scratch:
        tokenized = materialized(
            _tokenize_documents(docs, tokenizer_json, end_id, dtype),
            scratch,
            compression="zstd",
        )
        counts = distributed_bincount(
            tokenized.select("token_ids"),
            lambda block: unpack_ids(block[0], dtype)[0],
            vocab_size,
        )
        lengths = compute_code_lengths(counts, max_code_length)
        used_ids = np.flatnonzero(lengths)
        code = spark.createDataFrame(
            pa.table({"token_id": used_ids, "length": lengths[used_ids].astype(int)}),
            _CODE_SCHEMA,
        )
        code.coalesce(1).write.parquet((folder / "code").path)
        _build_sorted_streams(tokenized, HuffmanCode(lengths), dtype).write.parquet(
            (folder / "streams").path, compression="none"
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` (in the ``bpe`` packed format)."""
    folder = Folder(spark, path)
    code = spark.read.schema(_CODE_SCHEMA).parquet((folder / "code").path).toArrow()
    lengths = np.bincount(code["token_id"].to_numpy(), code["length"].to_numpy())
    broadcast_code = spark.sparkContext.broadcast(HuffmanCode(lengths))

    def decode(
        streams: pa.Array, checkpoints: pa.ListArray, token_counts: pa.Array
    ) -> list[pa.Array]:
        ids = broadcast_code.value.decode(streams, checkpoints, token_counts.to_numpy())
        return [pack_ids(ids, lengths_to_offsets(token_counts.to_numpy()))]

    encoded = spark.read.schema(_STREAMS_SCHEMA).parquet((folder / "streams").path)
    decoded = with_computed_columns(
        encoded, ["stream", "checkpoints", "n_tokens"], decode, "token_ids binary"
    )
    return decoded.drop("checkpoints", "stream")


def _tokenize_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int, dtype: str
) -> DataFrame:
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(texts: pa.Array) -> Iterator[list]:
        tokenizer = _get_piece_tokenizer(broadcast_json.value)
        for ids, offsets in map(
            flat_lists, encode_by_pieces(texts, tokenizer.special_ids, tokenizer.encode)
        ):
            new_offsets = offsets + np.arange(len(offsets))
            yield [
                np.diff(new_offsets),
                pack_ids(
                    np.insert(ids.astype(dtype), offsets[1:], end_id),
                    new_offsets,
                    dtype,
                ),
            ]

    texts = docs.select(col("doc_id").cast("long"), sanitize_text()).withColumn(
        "tie", xxhash64("text")
    )
    schema = "n_tokens long, token_ids binary"
    return with_computed_columns(
        texts, ["text"], tokenize, schema, _TOKENIZE_BLOCK_BYTES
    ).drop("text")


class _PieceTokenizer:
    """Runs the ``tokenizers`` BPE model on pre-tokenized pieces after applying the byte-to-Unicode mapping."""

    def __init__(self, tokenizer_json: str):
        vocabulary = Vocabulary.from_json(tokenizer_json)
        self.special_ids = vocabulary.special_ids
        self._token_bytes = pc.binary_length(vocabulary.tokens).to_numpy()
        self._model = Tokenizer(Tokenizer.from_str(tokenizer_json).model)

    def encode(self, pieces: pa.BinaryArray) -> pa.ListArray:
        data, offsets = flatten_bytes(pieces)
        mapped_text = data.tobytes().decode("latin-1").translate(BYTE_TO_UNICODE)
        batches = batched(
            (mapped_text[start:end] for start, end in pairwise(offsets.tolist())),
            _PIECES_PER_CALL,
        )
        id_batches = (
            self._model.encode_batch_fast([batch], is_pretokenized=True)[0].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(id_batches), np.int32)
        return unflatten_lists(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


@lru_cache(maxsize=1)
def _get_piece_tokenizer(tokenizer_json: str) -> _PieceTokenizer:
    return _PieceTokenizer(tokenizer_json)


def _build_sorted_streams(
    tokenized: DataFrame, code: HuffmanCode, dtype: str
) -> DataFrame:
    """Build the ``streams`` table, range-partitioned by id, with ``start`` offsets that continue across partitions."""
    spark = tokenized.sparkSession
    broadcast_code = spark.sparkContext.broadcast(code)
    num_parts = get_shuffle_partitions(spark)
    df = tokenized.withColumn("part", range_partition_id(tokenized, _SORT_COLUMNS))
    totals = dict(df.groupBy("part").agg(F.sum("n_tokens")).collect())
    part_offsets = literal_lookup_array(
        lengths_to_offsets([totals.get(part, 0) for part in range(num_parts)]).tolist()
    )

    def encode(packed_ids: pa.Array) -> tuple[pa.Array, pa.Array]:
        return broadcast_code.value.encode(*unpack_ids(packed_ids, dtype))

    encoded = with_computed_columns(
        df, ["token_ids"], encode, "stream binary, checkpoints array<long>"
    ).drop("token_ids")
    window = (
        Window.partitionBy("part")
        .orderBy(*_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    start = part_offsets[col("part")] + F.sum("n_tokens").over(window) - col("n_tokens")
    ordered = (
        encoded.repartitionById(num_parts, "part")
        .withColumn("start", start)
        .sortWithinPartitions("part", *_SORT_COLUMNS)
    )
    return ordered.select("doc_id", "start", "n_tokens", "checkpoints", "stream")
