"""A positional inverted index of a corpus, stored as a table, with phrase and proximity search.

The index is partitioned by document: a *segment* covers a few megabytes of whole texts, and has one row per term
with the term's word positions in the segment. As a result, posting lists are bounded by the segment size even for
frequent terms, indexing needs no shuffle, and each segment can be queried independently. The row with the empty term
holds the segment's document directory.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, posexplode

from tallyhouse.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from tallyhouse.llm.documents import ROW_KEY, row_key, sanitize_text
from tallyhouse.llm.tasks import map_blocks, ship_library

SEGMENT_BYTES = 8 << 20

_DIRECTORY_TERM = ""
_NO_TERM = -1
_CANDIDATES_PER_BATCH = 500_000

_INDEX_SCHEMA = f"segment long, term string, gaps binary, documents array<struct<key: {ROW_KEY}, n_words: long>>"
_MATCHES_SCHEMA = (
    "segment long, entry long, phrase long, exact boolean, start long, end long"
)


def write_index(
    docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index all words, as split by ``arrays.split_words``, write the index to a new path and read it back."""

    def build_segments(blocks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for segment_id, block in enumerate(
            blocks, TaskContext.get().partitionId() << 32
        ):
            words, word_counts = split_words(block["text"])
            entries = pa.StructArray.from_arrays(
                [block["key"], pa.array(word_counts)], ["key", "n_words"]
            )
            yield [
                [segment_id],
                [_DIRECTORY_TERM],
                [b""],
                pa.ListArray.from_arrays([0, len(entries)], entries),
            ]
            terms, gaps = _build_posting_lists(words)
            yield [np.full(len(terms), segment_id), terms, gaps, pa.nulls(len(terms))]

    index_df = map_blocks(
        docs.select(sanitize_text(), row_key().alias("key")),
        build_segments,
        _INDEX_SCHEMA,
        segment_bytes,
    )
    index_df.write.option("parquet.enable.dictionary", "false").parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(_INDEX_SCHEMA).parquet(path)


def _build_posting_lists(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the distinct terms and their positions, delta-encoded as 32-bit integers."""
    encoded = words.dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(np.bincount(term_ids))
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype("<u4")
    gaps = np.diff(positions, prepend=positions[:1])
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    return encoded.dictionary, unflatten_bytes(gaps, 4 * offsets)


def get_indexed_documents(index_df: DataFrame) -> DataFrame:
    """Return each indexed document's ``segment``, ``entry`` within the segment, ``key`` and ``n_words``."""
    directories_df = index_df.filter(col("term") == _DIRECTORY_TERM)
    entries_df = directories_df.select(
        "segment", posexplode("documents").alias("entry", "document")
    )
    return entries_df.select("segment", col("entry").cast("long"), "document.*")


@dataclass(frozen=True)
class Phrases:
    """Distinct phrases to search for. Each row of ``words`` holds indices into ``terms``, right-padded with -1."""

    terms: pa.Array
    words: np.ndarray


def search(index_df: DataFrame, phrases: Phrases, max_gap: int = 0) -> DataFrame:
    """Find all in-order occurrences of each phrase's words, with at most ``max_gap`` intervening words in total.

    A match lies within one document, identified by ``segment`` and ``entry``, from word ``start`` to ``end``
    (exclusive). It is ``exact`` if there are no intervening words. The scan is filtered to the posting lists of the
    query terms. The phrases are broadcast, so the caller must bound their size.
    """
    spark = index_df.sparkSession
    ship_library(spark)
    broadcast_phrases = spark.sparkContext.broadcast(phrases)
    terms_df = spark.createDataFrame(
        pa.table(
            {"term": pa.concat_arrays([phrases.terms, pa.array([_DIRECTORY_TERM])])}
        )
    )

    def search_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _Segment(pa.concat_batches(list(batches))).matches(
            broadcast_phrases.value, max_gap
        )

    postings_df = index_df.join(broadcast(terms_df), "term", "left_semi")
    return postings_df.groupBy("segment").applyInArrow(search_segment, _MATCHES_SCHEMA)


class _Segment:
    """The posting lists fetched for one segment, packed into a sorted array of ``list_id << 32 | position``."""

    def __init__(self, rows: pa.RecordBatch):
        self._number = rows["segment"][0].as_py()
        self._terms = rows["term"]
        self._document_starts = lengths_to_offsets(
            rows["documents"].flatten().field("n_words").to_numpy()
        )
        data, offsets = flatten_bytes(rows["gaps"])
        self._list_starts = offsets[:-1] // 4
        self._sizes = np.diff(offsets) // 4
        prefix_sums = lengths_to_offsets(data.view("<u4"))
        bases = (np.arange(len(rows)) << 32) - prefix_sums[self._list_starts]
        self._postings = np.append(
            prefix_sums[1:] + np.repeat(bases, self._sizes), np.iinfo(np.int64).max
        )

    def matches(self, phrases: Phrases, max_gap: int) -> Iterator[pa.RecordBatch]:
        """Intersect each phrase's posting lists, shortest first, shifting each by its word's offset in the phrase."""
        list_id_by_term = (
            pc.index_in(phrases.terms, self._terms).fill_null(_NO_TERM).to_numpy()
        )
        is_padding = phrases.words == _NO_TERM
        phrase_lists = np.where(is_padding, _NO_TERM, list_id_by_term[phrases.words])
        list_sizes = np.where(
            is_padding,
            np.inf,
            np.where(phrase_lists == _NO_TERM, 0, self._sizes[phrase_lists]),
        )
        rarest_first = list_sizes.argsort(axis=1, kind="stable")
        min_sizes = list_sizes.min(axis=1).astype(np.int64)
        matchable_ids = np.flatnonzero(min_sizes)
        batch_ids = (
            lengths_to_offsets(min_sizes[matchable_ids] * (max_gap + 1))[:-1]
            // _CANDIDATES_PER_BATCH
        )
        for batch_phrase_ids in np.split(
            matchable_ids, np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            phrase_ids, starts = self._candidates(
                batch_phrase_ids,
                phrase_lists,
                rarest_first[batch_phrase_ids, 0],
                max_gap,
            )
            for offset_by_phrase in rarest_first.T[1:]:
                word_offsets = offset_by_phrase[phrase_ids]
                list_ids = phrase_lists[phrase_ids, word_offsets]
                in_range = (list_ids == _NO_TERM) | (
                    self._next(list_ids, starts + word_offsets)
                    <= starts + word_offsets + max_gap
                )
                phrase_ids = phrase_ids[in_range]
                starts = starts[in_range]
            yield self._confirmed(
                *np.divmod(np.unique(phrase_ids << 32 | starts), 1 << 32),
                phrase_lists,
                max_gap,
            )

    def _candidates(
        self,
        phrase_ids: np.ndarray,
        phrase_lists: np.ndarray,
        word_offsets: np.ndarray,
        max_gap: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate phrase ids and start positions from the postings of the words at ``word_offsets``."""
        rarest_lists = phrase_lists[phrase_ids, word_offsets]
        list_sizes = self._sizes[rarest_lists]
        latest_starts = (
            self._postings[concat_ranges(self._list_starts[rarest_lists], list_sizes)]
            & 0xFFFFFFFF
        ) - np.repeat(word_offsets, list_sizes)
        starts = (latest_starts[:, None] - np.arange(max_gap + 1)).ravel()
        return (
            np.repeat(phrase_ids, list_sizes * (max_gap + 1))[starts >= 0],
            starts[starts >= 0],
        )

    def _next(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each posting list's first position at or after the given one, or a sentinel beyond any segment."""
        bases = list_ids.astype(np.int64) << 32
        return np.minimum(
            self._postings[self._postings.searchsorted(bases + positions)] - bases,
            1 << 31,
        )

    def _confirmed(
        self,
        phrase_ids: np.ndarray,
        starts: np.ndarray,
        phrase_lists: np.ndarray,
        max_gap: int,
    ) -> pa.RecordBatch:
        """Return the candidates whose words occur in order, within ``max_gap`` and in a single document."""
        candidate_lists = phrase_lists[phrase_ids]
        ends = starts
        for list_ids in candidate_lists.T:
            ends = np.where(list_ids == _NO_TERM, ends, self._next(list_ids, ends) + 1)
        gaps = ends - starts - (candidate_lists != _NO_TERM).sum(axis=1)
        entries = self._document_starts.searchsorted(starts, "right") - 1
        doc_starts = self._document_starts[entries]
        doc_ends = self._document_starts[entries + 1]
        columns = {
            "segment": np.full(len(entries), self._number),
            "entry": entries,
            "phrase": phrase_ids,
            "exact": gaps == 0,
        }
        matches = pa.record_batch(
            columns | {"start": starts - doc_starts, "end": ends - doc_starts}
        )
        return matches.filter(
            (self._next(candidate_lists[:, 0], starts) == starts)
            & (gaps <= max_gap)
            & (ends <= doc_ends)
        )
