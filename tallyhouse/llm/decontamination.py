"""Detect benchmark contamination in training documents by searching a positional index for benchmark word windows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    greatest,
    lit,
    octet_length,
    shiftright,
    sort_array,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges, split_words
from tallyhouse.llm.documents import sanitize_text, exclude_by_row_key
from tallyhouse.llm.postings import Phrases, get_indexed_documents, search, write_index
from tallyhouse.operators.changes import union_all
from tallyhouse.operators.skew import with_preceding_aggregates
from tallyhouse.sources.folders import Folder, materialized, temporary_folder

WINDOW_WORDS = 10
MAX_GAP = 2

# Search the benchmark in blocks of this many text bytes to bound the data that is collected and broadcast.
QUERY_BLOCK_BYTES = 2 << 20

_DOCUMENT_KEY = ("segment", "entry")


def find_benchmark_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_gap: int = MAX_GAP,
    block_bytes: int = QUERY_BLOCK_BYTES,
    scratch: Folder | None = None,
) -> DataFrame:
    """Return the ``postings.search`` matches for every window of every benchmark item, tagged with ``item_id``.

    A window is ``window_words`` consecutive words. A shorter item forms one window, and an item with no words has none.
    """
    spark, match_dfs = index.sparkSession, []
    for items in _iter_item_blocks(benchmark, block_bytes, scratch):
        phrases, phrase_items = _build_windows(items, window_words)
        phrase_items = broadcast(
            spark.createDataFrame(phrase_items, "phrase long, item_id string")
        )
        match_dfs.append(
            materialized(
                search(index, phrases, max_gap)
                .join(phrase_items, "phrase")
                .drop("phrase"),
                scratch,
            )
        )
    return union_all(match_dfs)


def _iter_item_blocks(
    benchmark: DataFrame, block_bytes: int, scratch: Folder | None
) -> Iterator[pa.Table]:
    """Yield the distinct items in blocks of at most ``block_bytes``, not counting each block's last item."""
    items = benchmark.select(col("item_id").cast("string"), sanitize_text()).distinct()
    item_bytes = octet_length("text") + 1
    sort_key = xxhash64("item_id", "text")
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items.toArrow()
        return
    items_with_offsets = materialized(
        with_preceding_aggregates(
            items, [], [sort_key], shiftright(sort_key, 56), offset=(F.sum, item_bytes)
        ),
        scratch,
    )
    for start in range(0, total_bytes, block_bytes):
        yield items_with_offsets.filter(
            coalesce("offset", lit(0)).between(start, start + block_bytes - 1)
        ).toArrow()


def _build_windows(items: pa.Table, window_words: int) -> tuple[Phrases, pa.Table]:
    """Return the items' distinct windows and a table mapping ``phrase`` to ``item_id``."""
    words, lengths = split_words(items["text"].combine_chunks())
    encoded = words.dictionary_encode()
    offsets = lengths_to_offsets(lengths)
    window_counts = np.maximum(lengths - window_words + 1, lengths > 0)
    item_indices = np.repeat(np.arange(len(lengths)), window_counts)
    positions = concat_ranges(offsets[:-1], window_counts)[:, None] + np.arange(
        window_words
    )
    windows = np.where(
        positions < offsets[item_indices + 1, None],
        encoded.indices.to_numpy().take(positions, mode="clip"),
        -1,
    )
    unique_windows, phrase_ids = np.unique(windows, axis=0, return_inverse=True)
    phrase_items = pa.table(
        {"phrase": phrase_ids, "item_id": items["item_id"].take(item_indices)}
    )
    return Phrases(encoded.dictionary, unique_windows), phrase_items.group_by(
        phrase_items.column_names
    ).aggregate([])


def find_matched_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_gap: int = MAX_GAP,
) -> DataFrame:
    """Return the passages matching each benchmark item: ``doc_id``, ``item_id``, ``exact``, ``start`` and ``end``.

    A passage covers the zero-based word range ``[start, end)``. An item's overlapping or adjacent matches are merged,
    with ``exact`` and gapped matches kept separate. Null texts match nothing, ids may be null in either table, and
    duplicate rows produce duplicate passages. Other columns are ignored, and an empty table produces no rows.
    """
    group_keys = (*_DOCUMENT_KEY, "item_id", "exact")
    window_spec = Window.partitionBy(*group_keys).orderBy("start")
    max_preceding_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with temporary_folder(docs.sparkSession) as scratch:
        index = write_index(docs, (scratch / "index").path)
        passages = (
            find_benchmark_matches(
                index, benchmark, window_words, max_gap, scratch=scratch
            )
            .withColumn("apart", col("start") > max_preceding_end)
            .withColumn("passage", count_if("apart").over(window_spec))
            .groupBy(*group_keys, "passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        )
        doc_passages = passages.join(get_indexed_documents(index), list(_DOCUMENT_KEY))
        return materialized(
            doc_passages.select("key.doc_id", "item_id", "exact", "start", "end")
        )


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_gap: int = MAX_GAP,
) -> DataFrame:
    """Return benchmark contamination metrics for each row.

    The columns are ``doc_id``, ``n_words``, ``n_hit`` (words inside exact matches), ``item_ids`` (the items with
    exact matches, sorted as strings), ``contaminated`` (any exact match) and ``n_near_hit`` (words inside matches that
    may have gaps). A null text in either table has no words. Items may share an id; an item with a null id counts
    towards hits but is not listed. Each row is evaluated on its own text, so null ids and duplicate rows are preserved.
    Other columns are ignored. An empty benchmark produces no hits.
    """
    with temporary_folder(docs.sparkSession) as scratch:
        index = write_index(docs, (scratch / "index").path)
        hits = _aggregate_hits(
            find_benchmark_matches(
                index, benchmark, window_words, max_gap, scratch=scratch
            )
        )
        report = (
            get_indexed_documents(index)
            .join(hits, list(_DOCUMENT_KEY), "left")
            .fillna(0, ["n_hit", "n_near_hit"])
        )
        return materialized(
            report.select(
                "key.doc_id",
                "n_words",
                "n_hit",
                coalesce("item_ids", array()).alias("item_ids"),
                (col("n_hit") > 0).alias("contaminated"),
                "n_near_hit",
            )
        )


def _aggregate_hits(matches: DataFrame) -> DataFrame:
    """Aggregate hit counts and item ids per document, counting words in overlapping matches only once."""
    preceding_rows = (
        Window.partitionBy(*_DOCUMENT_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ends = {"n_hit": when(col("exact"), col("end")), "n_near_hit": col("end")}
    new_word_counts = {
        name: end - greatest("start", F.max(end).over(preceding_rows))
        for name, end in ends.items()
    }
    item_ids = sort_array(collect_set(when(col("exact"), col("item_id"))))
    totals = (F.sum(greatest(name, lit(0))).alias(name) for name in ends)
    return (
        matches.withColumns(new_word_counts)
        .groupBy(*_DOCUMENT_KEY)
        .agg(*totals, item_ids.alias("item_ids"))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows that ``build_contamination_report`` would flag as contaminated, preserving all columns."""
    with temporary_folder(docs.sparkSession) as scratch:
        index = write_index(docs, (scratch / "index").path)
        matches = find_benchmark_matches(
            index, benchmark, window_words, max_gap=0, scratch=scratch
        )
        matched_docs = matches.select(*_DOCUMENT_KEY).distinct()
        contaminated_keys = materialized(
            get_indexed_documents(index)
            .join(matched_docs, list(_DOCUMENT_KEY))
            .select("key")
        )
    return exclude_by_row_key(docs, contaminated_keys)
