from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import quality
from tallyhouse.llm.quality import QualityRule, TextMetrics


@given(st.lists(st.sampled_from(["a", "a a a a", "b", "é b a b a a b b"]), max_size=25))
def test_repeated_word_count_matches_naive_implementation(lines):
    words = " ".join(lines).split()
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    covered = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    assert TextMetrics("\n".join(lines).encode()).n_repeat_words == len(covered)


def test_orders_rules_by_marginal_rejections_per_cost():
    rules = [
        QualityRule(name, bool) for name in ("dear", "overlapping", "cheap", "idle")
    ]
    outcome_counts = {
        (True, False, False, False): 50,
        (False, True, True, False): 20,
        (False, False, False, False): 30,
    }
    steps = quality.order_rules(rules, [10.0, 2.0, 1.0, 0.5], outcome_counts)
    assert [step.rule.name for step in steps] == [
        "cheap",
        "dear",
        "idle",
        "overlapping",
    ]
    assert [step.selectivity for step in steps] == [0.2, 50 / 80, 0, 0]
