"""Apply quality rules as a short-circuit cascade.

A document is rejected by the first rule it fails, and the remaining rules are skipped. Rule order affects only the
cost, not the verdict, so it is planned on a sample: each step picks the rule that rejects the most remaining
documents per second. Applying the rules needs no shuffle.
"""

import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from tallyhouse.llm.documents import sanitize_text
from tallyhouse.llm.tasks import vectorize_text_function, with_computed_columns

SAMPLE_ROWS = 2_000
REPEAT_WINDOW = 8

# Characters that are common in markup, tables and spam but rare in prose.
_SYMBOLS = b"#*$%&|<>"
_NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
_ASCII = bytes(range(128))
_ASCII_UPPER = _ASCII[ord("A") : ord("Z") + 1]
_ASCII_LOWER = _ASCII[ord("a") : ord("z") + 1]


class TextMetrics:
    """Lazily computed metrics for one text. Words are split on ASCII whitespace."""

    def __init__(self, data: bytes, words: list[bytes] | None = None):
        self.data = data
        self.words = data.split() if words is None else words
        self.n_words = len(self.words)

    def count_of(self, characters: bytes) -> int:
        """Count the occurrences of the given ASCII characters in the text."""
        return len(self.data) - len(self.data.translate(None, characters))

    @cached_property
    def word_chars(self) -> int:
        """The number of code points in words."""
        return len(self.data.decode()) - self.count_of(b" \t\n\v\f\r")

    @cached_property
    def n_symbols(self) -> int:
        return self.count_of(_SYMBOLS)

    @cached_property
    def n_letters(self) -> int:
        non_ascii = self.data.translate(None, _ASCII).decode()
        return self.count_of(_ASCII_UPPER + _ASCII_LOWER) + len(
            _NOT_LETTERS.sub("", non_ascii)
        )

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.data.split(b"\n") if line and not line.isspace()]

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def dup_line_bytes(self) -> int:
        return sum(map(len, self.lines)) - sum(map(len, set(self.lines)))

    @cached_property
    def top_word_count(self) -> int:
        return max(Counter(self.words).values(), default=0)

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by any occurrence of a repeated n-gram of ``REPEAT_WINDOW`` words."""
        ngrams = zip(
            *(islice(self.words, offset, None) for offset in range(REPEAT_WINDOW)),
            strict=False,
        )
        hashes = np.sort(np.fromiter(map(hash, ngrams), np.int64))
        if not (hashes[1:] == hashes[:-1]).any():
            return 0
        # Equal hashes may be collisions, so assign exact n-gram ids by prefix doubling.
        word_ids: dict[bytes, int] = {}
        ngram_ids = np.fromiter(
            (word_ids.setdefault(word, len(word_ids)) for word in self.words), np.int64
        )
        width = 1
        while width < REPEAT_WINDOW:
            step = min(width, REPEAT_WINDOW - width)
            ngram_ids = np.unique(
                ngram_ids[:-step] << 32 | ngram_ids[step:], return_inverse=True
            )[1]
            width += step
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        return int(
            np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW, np.int8)))
        )


@dataclass(frozen=True)
class QualityRule:
    name: str
    rejects: Callable[[TextMetrics], bool]


MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# These rules are language-agnostic. Several follow Rae et al., "Scaling language models" (2021), appendix A.
RULES = (
    QualityRule("too_few_words", lambda metrics: metrics.n_words < MIN_WORDS),
    QualityRule(
        "repeated_passages",
        lambda metrics: 100 * metrics.n_repeat_words
        > MAX_REPEAT_PERCENT * metrics.n_words,
    ),
    QualityRule(
        "repeated_lines",
        lambda metrics: metrics.dup_line_bytes > 0.3 * len(metrics.data),
    ),
    QualityRule(
        "repeated_word",
        lambda metrics: metrics.top_word_count > max(0.3 * metrics.n_words, 15),
    ),
    QualityRule(
        "many_symbols", lambda metrics: metrics.n_symbols > 0.1 * metrics.n_words
    ),
    QualityRule(
        "few_letters", lambda metrics: metrics.n_letters < 0.6 * metrics.word_chars
    ),
    QualityRule(
        "shouting",
        lambda metrics: metrics.count_of(_ASCII_UPPER) > 0.5 * metrics.n_letters,
    ),
    QualityRule(
        "odd_word_length",
        lambda metrics: not 2 * metrics.n_words
        <= metrics.word_chars
        <= 20 * metrics.n_words,
    ),
)


@dataclass(frozen=True)
class CascadeStep:
    """A rule, its cost in ``seconds`` per document, and the fraction of its input that it rejects (``selectivity``)."""

    rule: QualityRule
    seconds: float
    selectivity: float


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[CascadeStep]:
    """Profile every rule on about ``sample_rows`` documents, and order the rules by rejections per unit cost.

    Rules overlap, so each step is scored only on the documents that pass the earlier steps. Ties go to the cheaper
    rule, and empty input preserves the given order.
    """

    def profile_rules(data: bytes) -> tuple[list[bool], list[float]]:
        words, verdicts, durations = data.split(), [], []
        for rule in rules:
            metrics = TextMetrics(data, words)
            start_time = time.perf_counter()
            verdicts.append(bool(rule.rejects(metrics)))
            durations.append(time.perf_counter() - start_time)
        return verdicts, durations

    sample_df = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    schema = "verdicts array<boolean>, seconds array<double>"
    profiled_df = with_computed_columns(
        sample_df,
        [sanitize_text().cast("binary")],
        vectorize_text_function(profile_rules),
        schema,
    )
    total_seconds = array(*(F.sum(col("seconds")[i]) for i in range(len(rules))))
    outcomes = (
        profiled_df.groupBy("verdicts")
        .agg(F.count("*").alias("docs"), total_seconds.alias("seconds"))
        .collect()
    )
    n_sampled = max(sum(outcome.docs for outcome in outcomes), 1)
    costs = [
        sum(outcome.seconds[i] for outcome in outcomes) / n_sampled
        for i in range(len(rules))
    ]
    return order_rules(
        rules, costs, {tuple(outcome.verdicts): outcome.docs for outcome in outcomes}
    )


def order_rules(
    rules: Sequence[QualityRule],
    costs: Sequence[float],
    verdict_counts: Mapping[tuple[bool, ...], int],
) -> list[CascadeStep]:
    """Order the rules greedily, given the document count for each combination of verdicts."""
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        rejection_counts = {
            i: sum(count for verdicts, count in verdict_counts.items() if verdicts[i])
            for i in remaining
        }
        best = max(
            remaining,
            key=lambda i: (rejection_counts[i] / max(costs[i], 1e-12), -costs[i]),
        )
        steps.append(
            CascadeStep(
                rules[best],
                costs[best],
                rejection_counts[best] / max(sum(verdict_counts.values()), 1),
            )
        )
        verdict_counts = {
            verdicts: count
            for verdicts, count in verdict_counts.items()
            if not verdicts[best]
        }
        remaining.remove(best)
    return steps


def with_quality_verdict(
    docs: DataFrame, cascade: Sequence[CascadeStep], metric_names: Sequence[str] = ()
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` (the first failed rule) and the requested ``TextMetrics`` counts.

    Each row is evaluated independently on its full text, regardless of length or duplicates, and a metric exactly at
    a rule's threshold passes. Null text is treated as empty, so the default rules reject it and all its counts are
    zero. Other columns pass through unless their names collide with the new ones, and empty input returns no rows.
    """
    rules = [step.rule for step in cascade]

    def apply_rules(data: bytes) -> tuple:
        metrics = TextMetrics(data)
        rejected_by = next((rule.name for rule in rules if rule.rejects(metrics)), None)
        return (
            rejected_by is None,
            rejected_by,
            *(getattr(metrics, name) for name in metric_names),
        )

    schema = ", ".join(
        [
            "kept boolean",
            "rejected_by string",
            *(f"{name} long" for name in metric_names),
        ]
    )
    return with_computed_columns(
        docs,
        [sanitize_text().cast("binary")],
        vectorize_text_function(apply_rules),
        schema,
    )
