"""Language identification by sparse logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The classifier is trained on a bounded sample of them,
and its confidence is calibrated on a held-out split of that sample. N-grams are hashed into a fixed number of
buckets, so model size is independent of the corpus and inference requires no shuffle.
"""

import sys
import unicodedata
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, map_from_arrays, size

from tallyhouse.llm.arrays import flat_lists
from tallyhouse.llm.documents import sanitize_text
from tallyhouse.llm.ftrl import Ftrl, fit_temperature, softmax
from tallyhouse.llm.tasks import (
    vectorize_text_function,
    distributed_bincount,
    with_computed_columns,
)
from tallyhouse.operators.skew import hash_fraction
from tallyhouse.sources.folders import materialized, temporary_folder

UNDETERMINED = "und"
SAMPLE_ROWS = 5_000
MAX_ENTRIES = 8_000_000

# Training uses 2 MB of memory per language.
MAX_LANGUAGES = 500

MAX_NGRAM_LENGTH = 4
NUM_BUCKETS = 1 << 18

_EPOCHS = 2
_CALIBRATE_EVERY = 5
_CHARS_PER_CHUNK = 1 << 20
_SPACE = ord(" ")
# Fibonacci hashing constant: 2**32 divided by the golden ratio, an odd multiplier with well-mixed bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``rows`` maps each bucket to its row of per-language ``weights``. Buckets with all-zero weights share row 0.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _tf_idf(buckets, counts, self.idf) @ self.weights.take(
            self.rows.take(buckets), axis=0
        )


def train_language_model(
    docs: DataFrame, sample_rows: int = SAMPLE_ROWS, max_entries: int = MAX_ENTRIES
) -> LanguageModel:
    """Train a classifier to predict ``lang`` from ``text``, skipping examples with a null language or no letters.

    Collects the n-gram counts of at most ``sample_rows`` distinct texts, up to ``max_entries`` counts in total. The
    sample is stratified with an equal quota per language, so rare languages are learned too. With no labelled text,
    the model always predicts ``und``.
    """
    labelled_docs = docs.select(sanitize_text(), col("lang").cast("string")).filter(
        isnotnull("lang")
    )
    lang_counts = dict(
        labelled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} different values; is it a column of language codes?"
        )
    frequencies = distributed_bincount(
        labelled_docs.select("text"), _document_frequencies, NUM_BUCKETS
    )
    idf = (np.log((1 + sum(lang_counts.values())) / (1 + frequencies)) + 1).astype(
        np.float32
    ) * (frequencies > 0)

    sample = _sample_training_data(labelled_docs, lang_counts, sample_rows, max_entries)
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    (buckets, offsets), (counts, _) = (
        flat_lists(sample[name].combine_chunks()) for name in ("buckets", "counts")
    )
    examples = list(
        zip(
            np.split(buckets, offsets[1:-1]),
            np.split(counts, offsets[1:-1]),
            strict=True,
        )
    )
    order = np.argsort(sample["draw"].to_numpy())
    holdout_indices = np.concatenate(
        [
            order[:0],
            *(
                order[labels[order] == label][_CALIBRATE_EVERY - 1 :: _CALIBRATE_EVERY]
                for label in set(labels)
            ),
        ]
    )

    learner = Ftrl(NUM_BUCKETS, len(languages))
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for index in rng.permutation(order[~np.isin(order, holdout_indices)]):
            learner.learn(
                examples[index][0], _tf_idf(*examples[index], idf), labels[index]
            )
    weights = learner.weights()
    is_active = weights.any(axis=1)
    rows = (np.cumsum(is_active) * is_active).astype(np.int32)
    model = LanguageModel(
        tuple(languages), idf, rows, np.pad(weights[is_active], ((1, 0), (0, 0)))
    )
    logits = np.array(
        [model.logits(*examples[index]) for index in holdout_indices], float
    )
    return replace(model, temperature=fit_temperature(logits, labels[holdout_indices]))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full text, and its calibrated probability as ``score``.

    Each prediction depends only on the row's own text, regardless of length or duplicates. A text that is null or has
    no letters gets ``und`` with score 0, and ties go to the first language in sorted order. Other columns pass through
    unless they share a name with an output column, and an empty table stays empty.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_language(text: str) -> tuple[str, float]:
        model, (buckets, counts) = broadcast_model.value, ngram_counts(text)
        if not len(buckets) or not model.languages:
            return UNDETERMINED, 0.0
        probabilities = softmax(
            model.logits(buckets, counts).astype(float) / model.temperature
        )
        return model.languages[probabilities.argmax()], probabilities.max()

    return with_computed_columns(
        docs,
        [sanitize_text()],
        vectorize_text_function(predict_language),
        "lang_pred string, score double",
    )


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hash buckets of a text's character n-grams and their counts; empty if it has no letters.

    Letters are lowercased, and the characters between words are collapsed to a single space.
    """
    if not any(map(str.isalpha, text)):
        return np.empty(0, np.int32), np.empty(0, np.int32)
    chars = _build_case_fold_table().take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), np.int32)
    )
    is_space = chars == _SPACE
    chars = chars[np.append(True, ~(is_space[1:] & is_space[:-1]))]
    if len(chars) <= _CHARS_PER_CHUNK:
        return np.unique(_hash_ngrams(chars, 0), return_counts=True)
    chunk_starts = range(0, len(chars), _CHARS_PER_CHUNK)
    counts = sum(
        np.bincount(_hash_ngrams(chars, start), minlength=NUM_BUCKETS)
        for start in chunk_starts
    )
    return np.flatnonzero(counts), counts[counts > 0]


def _hash_ngrams(chars: np.ndarray, start: int) -> np.ndarray:
    """Return the hash buckets of the n-grams that begin in the chunk of ``_CHARS_PER_CHUNK`` characters at ``start``."""
    chars = chars[start : start + _CHARS_PER_CHUNK + MAX_NGRAM_LENGTH - 1]
    hashes = [chars * _HASH_MULTIPLIER]
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] ^ chars[offset:]) * _HASH_MULTIPLIER)
    all_hashes = np.concatenate(
        [ngram_hashes[:_CHARS_PER_CHUNK] for ngram_hashes in hashes]
    )
    return (all_hashes >> (33 - NUM_BUCKETS.bit_length())).view(np.int32)


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup table that maps letters and marks to lowercase and everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _SPACE
        for char in characters
    )
    return np.fromiter(folded, np.uint32)


def _tf_idf(buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute L2-normalized TF-IDF values with sublinear (logarithmic) term frequency."""
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(buckets)
    return values / max(float(values @ values) ** 0.5, 1e-12)


def _document_frequencies(block: pa.RecordBatch) -> np.ndarray:
    return np.concatenate([ngram_counts(text)[0] for text in block["text"].to_pylist()])


def _sample_training_data(
    labelled_docs: DataFrame,
    lang_counts: dict[str, int],
    sample_rows: int,
    max_entries: int,
) -> pa.Table:
    """Collect a stratified sample: the ``lang``, ``buckets`` and ``counts`` of the texts with the lowest ``draw``.

    ``draw`` approximates a text's random rank within its language, so the lowest values cover all languages evenly.
    """
    lang_count_map = map_from_arrays(
        lit(list(lang_counts)).cast("array<string>"),
        lit(list(lang_counts.values())).cast("array<long>"),
    )
    quota, remaining_rows = 0.0, sample_rows
    for index, available_rows in enumerate(sorted(lang_counts.values())):
        quota = max(quota, remaining_rows / (len(lang_counts) - index))
        remaining_rows -= min(available_rows, quota)
    random_rank = hash_fraction("text", "lang") * lang_count_map[col("lang")]
    sampled_docs = (
        labelled_docs.filter(random_rank < quota)
        .distinct()
        .withColumn("draw", random_rank)
    )
    features = with_computed_columns(
        sampled_docs,
        ["text"],
        vectorize_text_function(ngram_counts),
        "buckets array<int>, counts array<int>",
    )
    with temporary_folder(labelled_docs.sparkSession) as scratch:
        materialized_features = materialized(features.drop("text"), scratch)
        candidates = (
            materialized_features.select("draw", size("buckets").alias("entries"))
            .orderBy("draw")
            .limit(sample_rows)
            .toArrow()
        )
        ranks_within_budget = candidates["draw"].to_numpy()[
            np.cumsum(candidates["entries"].to_numpy()) <= max_entries
        ]
        return materialized_features.filter(
            (col("draw") <= ranks_within_budget.max(initial=-1)) & (size("buckets") > 0)
        ).toArrow()
