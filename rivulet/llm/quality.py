"""Text quality classifier: hashed word n-grams, logistic regression, FTRL updates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from rivulet.llm._words import hashed_words, mix
from rivulet.llm.linear import Ftrl, Model, collect_examples, distinct_features, labelled_sample, lists

BITS = 20


def ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct words, punctuation runs and pairs of neighbours, as feature numbers."""
    hashes, bounds = hashed_words(texts, symbols=True)
    single = hashes[:, 0]
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    pairs = mix(single[:-1] * np.uint64(3) + single[1:])[owner[:-1] == owner[1:]]
    pair_owner = owner[:-1][owner[:-1] == owner[1:]]
    return distinct_features(np.concatenate([single, pairs]), np.concatenate([owner, pair_owner]), len(bounds) - 1, BITS)


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None, rows: int = 8_000, epochs: int = 5) -> Model:
    """Fit on at most ``rows`` documents labelled in ``labels.quality``.

    Rows are learnt one after the other in a fixed order.  The L1 penalty keeps
    the weight of rare n-grams at zero.  Without usable labels every score is 0.5.
    """
    sample = labelled_sample(docs, labels, "quality", rows, usable)
    table = collect_examples(sample, lambda texts: [lists(*ngram_features(texts))], "features array<int>")
    learner = Ftrl(BITS, alpha=0.3, beta=1.0, l1=2.0, l2=0.1)
    targets, features = table["label"].to_pylist(), [np.append(x.values.to_numpy(), 1 << BITS) for x in table["features"]]
    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(targets)):
            at = features[i]
            p = 1 / (1 + np.exp(-np.clip(learner.weights(at).sum(), -35, 35)))
            learner.step(at, p - targets[i])
    return learner.model()
