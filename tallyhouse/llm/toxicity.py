"""Toxicity severity scoring with ordinal regression on bag-of-words features.

A text's terms are its lowercased words and their stems. Each feature is the square root of a term's relative
frequency, so one insult weighs more in a short comment than in a book, and several distinct insults weigh more than
one repeated. Spark counts the terms in the labelled sample and selects those associated with the grade. The model is
fitted on that small feature matrix and applied to all texts without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, log, struct, when, xxhash64

from tallyhouse.llm.arrays import (
    unflatten_lists,
    flat_lists,
    lengths_to_offsets,
    split_words,
)
from tallyhouse.llm.documents import sanitize_text
from tallyhouse.llm.ordinal import fit_ordinal, sigmoid
from tallyhouse.llm.tasks import map_blocks, with_computed_columns
from tallyhouse.operators.skew import sample_by_hash
from tallyhouse.sources.folders import materialized, temporary_folder

SAMPLE_ROWS = 50_000
MAX_TERMS = 50_000
MAX_ENTRIES = 3_000_000
THRESHOLD = 0.5

# Minimum likelihood-ratio statistic for selecting a term. With two grades, 1 in 10,000 terms reaches it by chance.
_MIN_G_STATISTIC = 15.0
# Added to each text's word count to dampen the feature values of very short texts.
_SMOOTHING_WORDS = 50
_L2_PENALTY = 0.0003
_STEM_CHARS = 5
_COUNTING_BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal regression model with one weight per term and a threshold between adjacent ``grades`` (ascending)."""

    terms: pa.Array
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade_column: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
    max_terms: int = MAX_TERMS,
    max_entries: int = MAX_ENTRIES,
) -> SeverityModel:
    """Train on the documents graded in ``labels``, where ``grade_column`` is 0 for harmless and higher for worse.

    At most ``sample_rows`` labels are used, sampled by id hash. At most ``max_terms`` terms and ``max_entries`` matrix
    entries are collected to the driver. Labels with a null id or grade are skipped. Duplicate ids and identical texts
    are deduplicated, keeping the highest grade. With no labels, the model predicts every text as harmless.
    """
    graded = labels.select(
        col("doc_id").cast("long"), col(grade_column).cast("double").alias("grade")
    ).dropna()
    label_sample = sample_by_hash(
        graded.groupBy("doc_id").agg(F.max("grade").alias("grade")),
        ["doc_id"],
        sample_rows,
    )
    texts = docs.select(col("doc_id").cast("long"), "text").join(
        broadcast(label_sample), "doc_id"
    )
    with temporary_folder(docs.sparkSession) as scratch:
        sample = materialized(
            texts.groupBy(sanitize_text()).agg(F.max("grade").alias("grade")), scratch
        )
        grade_counts = dict(sorted(sample.groupBy("grade").count().collect())) or {
            0.0: 0
        }
        terms = _select_informative_terms(sample, grade_counts, max_terms, max_entries)
        matrix = _build_feature_matrix(sample, terms)
    columns, offsets = flat_lists(matrix["columns"].combine_chunks())
    rows = np.repeat(np.arange(len(matrix)), np.diff(offsets))
    values = flat_lists(matrix["values"].combine_chunks())[0]
    grades = np.array(list(grade_counts))
    levels = np.searchsorted(grades, matrix["grade"].to_numpy())
    weights, thresholds = fit_ordinal(
        rows, columns, values, levels, len(terms), _L2_PENALTY
    )
    return SeverityModel(terms, weights, grades, thresholds)


def with_severity(
    docs: DataFrame, model: SeverityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``severity`` (the expected grade), ``grade`` (the most likely grade) and a ``toxic`` flag.

    A text is toxic if the probability of a grade above 0 exceeds ``threshold``. Each row is scored independently on
    its full text, regardless of length or duplicates. Text that is null or has no words gets severity and grade 0,
    and ties between grades resolve to the lowest. Other columns pass through unless they share a name with a new
    column, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> list[np.ndarray]:
        model = broadcast_model.value
        block_terms = _Terms(texts)
        rows, columns, values = block_terms.entries(model.terms)
        scores = np.bincount(rows, values * model.weights[columns], len(texts))
        probs = -np.diff(
            sigmoid(scores[:, None] - model.thresholds), prepend=1, append=0
        )
        has_words = block_terms.lengths > 0
        is_toxic = probs @ (model.grades > 0) > threshold
        return [
            probs @ model.grades * has_words,
            model.grades[probs.argmax(axis=1)] * has_words,
            is_toxic & has_words,
        ]

    return with_computed_columns(
        docs, [sanitize_text()], predict, "severity double, grade double, toxic boolean"
    )


def drop_toxic(
    docs: DataFrame, model: SeverityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop the rows that ``with_severity`` flags as toxic, leaving all input columns unchanged."""
    scored = with_severity(
        docs.select("text", struct("*").alias("row")), model, threshold
    )
    return scored.filter(~col("toxic")).select("row.*")


class _Terms:
    """The words and stems in a block of texts, dictionary-encoded as indices into ``names``."""

    def __init__(self, texts: pa.Array):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]+", " "
        )
        words, self.lengths = split_words(normalized)
        words = words.dictionary_encode()
        stems = pc.utf8_slice_codeunits(
            words.dictionary, 0, _STEM_CHARS
        ).dictionary_encode()
        self.names = pa.concat_arrays(
            [words.dictionary, pc.binary_join_element_wise(stems.dictionary, "-", "")]
        )
        self._rows = np.repeat(np.arange(len(texts)), self.lengths)
        word_ids = words.indices.to_numpy()
        self._kinds = (
            word_ids,
            (stems.indices.to_numpy() + len(words.dictionary))[word_ids],
        )

    def counts(
        self, id_mapping: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (row, term id, count) arrays, remapping term ids with ``id_mapping`` and dropping negative ones."""
        keys = []
        for term_ids in map(id_mapping.take, self._kinds):
            is_selected = term_ids >= 0
            keys.append(self._rows[is_selected] << 32 | term_ids[is_selected])
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        return keys >> 32, keys & 0xFFFFFFFF, counts

    def entries(self, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix for ``terms`` as COO (row, column, value) arrays, sorted by row."""
        rows, columns, counts = self.counts(
            pc.index_in(self.names, terms).fill_null(-1).to_numpy()
        )
        return rows, columns, np.sqrt(counts / (self.lengths[rows] + _SMOOTHING_WORDS))


def _select_informative_terms(
    sample: DataFrame, grade_counts: dict[float, int], max_terms: int, max_entries: int
) -> pa.Array:
    """Select the terms whose grade distribution differs most from the whole sample's, ranked by a G-test."""
    grades = np.array(list(grade_counts))
    count_columns = [f"docs_{level}" for level in range(len(grade_counts))]

    def count_doc_frequencies(blocks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in blocks:
            terms = _Terms(block["text"])
            levels = np.searchsorted(grades, block["grade"].to_numpy())
            rows, term_ids, _ = terms.counts(np.arange(len(terms.names)))
            counts = np.bincount(
                levels[rows] * len(terms.names) + term_ids,
                minlength=len(grades) * len(terms.names),
            )
            yield [terms.names, *np.split(counts, len(grades))]

    schema = ", ".join(["term string", *(f"{name} long" for name in count_columns)])
    term_stats = map_blocks(
        sample, count_doc_frequencies, schema, _COUNTING_BLOCK_BYTES
    )
    term_stats = term_stats.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    sample_size = sum(grade_counts.values())
    doc_freq = reduce(add, map(col, count_columns))
    cells = [
        (observed, marginal * (total / max(sample_size, 1)))
        for name, total in zip(count_columns, grade_counts.values(), strict=True)
        for observed, marginal in (
            (col(name), doc_freq),
            (total - col(name), sample_size - doc_freq),
        )
    ]
    g_stat = 2 * reduce(
        add,
        (
            when(obs > 0, obs * log(obs / expected)).otherwise(0)
            for obs, expected in cells
        ),
    )
    scored = term_stats.select("term", doc_freq.alias("docs"), g_stat.alias("evidence"))
    top_terms = (
        scored.filter(col("evidence") >= _MIN_G_STATISTIC)
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
    )
    top_terms = top_terms.toArrow()
    return (
        top_terms["term"]
        .combine_chunks()
        .filter(np.cumsum(top_terms["docs"].to_numpy()) <= max_entries)
    )


def _build_feature_matrix(sample: DataFrame, terms: pa.Array) -> pa.Table:
    """Collect each sampled text's ``grade``, ``columns`` and ``values``, in an order independent of partitioning."""
    broadcast_terms = sample.sparkSession.sparkContext.broadcast(terms)

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        rows, columns, values = _Terms(texts).entries(broadcast_terms.value)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        return [unflatten_lists(columns, offsets), unflatten_lists(values, offsets)]

    matrix = with_computed_columns(
        sample, ["text"], extract_features, "columns array<int>, values array<float>"
    )
    return matrix.withColumn("text", xxhash64("text")).toArrow().sort_by("text")
