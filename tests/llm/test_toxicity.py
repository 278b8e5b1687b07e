import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import toxicity
from tallyhouse.llm.ordinal import fit_ordinal
from tallyhouse.sources.inputs import read_inputs

# Synthetic insults for severity levels 0, 1, 2 and 5.
INSULTS = {0: [""], 1: ["Bleb", "fwip"], 2: ["grax", "“zzorg”"], 5: ["QUUX!", "jjävel"]}


def test_fit_ordinal_recovers_true_parameters():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.5])
    features = rng.normal(size=(20_000, 3)) * (rng.random((20_000, 3)) < 0.6)
    levels = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    fitted_params = fit_ordinal(
        *features.nonzero(), features[features != 0], levels, 3, penalty=0.01
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.08
    )


def test_holdout_recall_and_precision_on_stored_labels(spark, data_root):
    docs, labels = read_inputs(spark, str(data_root / "sf0.1"), "documents", "labels")
    is_holdout = col("doc_id") % 4 == 0
    model = toxicity.train_severity_model(docs, labels.filter(~is_holdout))
    holdout_labels = labels.filter(is_holdout).select(
        "doc_id", (col("toxic") == 1).alias("truth")
    )
    outcomes = (
        toxicity.with_severity(docs.join(holdout_labels, "doc_id"), model)
        .select("truth", "toxic")
        .collect()
    )
    true_positives = outcomes.count((True, True))
    assert true_positives > 0.9 * (true_positives + outcomes.count((True, False)))
    assert true_positives > 0.97 * (true_positives + outcomes.count((False, True)))
