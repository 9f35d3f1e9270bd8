"""Hashed linear classifiers: bounded training samples, FTRL fitting and sparse scoring.

A text is a set of feature numbers (hashes folded to ``2^bits``).  Models are
fitted on a bounded sample of labelled rows, whose features are extracted by the
executors; scoring adds up the weights of a text's features inside Arrow batches,
so it needs no shuffle and no memory beyond the weights and one batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import ship_package

#: features(texts) -> (feature numbers of all texts, where each text's features begin)
Features = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass
class Model:
    """Weights by feature number, and a bias."""

    weights: np.ndarray
    bias: float

    def scores(self, indices: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text."""
        sums = np.concatenate([[0.0], np.cumsum(self.weights[indices], dtype=np.float64)])
        return 1 / (1 + np.exp(-np.clip(sums[bounds[1:]] - sums[bounds[:-1]] + self.bias, -35, 35)))


class Ftrl:
    """Follow-the-regularised-leader (proximal) updates for logistic loss with L1 and L2 penalties."""

    def __init__(self, bits: int, alpha: float, beta: float, l1: float, l2: float):
        self.z, self.n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)  # the last is the bias
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def step(self, at: np.ndarray, gradient: np.ndarray | float) -> None:
        """One update of the distinct features ``at``."""
        w, n = self.weights(at), self.n[at]
        squared = np.square(gradient)
        self.z[at] += gradient - (np.sqrt(n + squared) - np.sqrt(n)) / self.alpha * w
        self.n[at] += squared

    def model(self) -> Model:
        w = self.weights()
        return Model(w[:-1].astype(np.float32), float(w[-1]))


def distinct_features(hashes: np.ndarray, owner: np.ndarray, texts: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Fold hashes to feature numbers and keep each once per text; ``owner`` is each hash's text."""
    keys = np.unique((owner.astype(np.uint64) << np.uint64(bits)) | (hashes >> np.uint64(64 - bits)))
    return (keys & np.uint64((1 << bits) - 1)).astype(np.int32), np.searchsorted(keys, np.arange(texts + 1, dtype=np.uint64) << np.uint64(bits))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, usable: Column | None = None) -> DataFrame:
    """At most ``rows`` labelled texts (text, label), spread evenly over the labelled documents.

    ``usable`` is a condition on doc_id that rows must meet to be learnt from.
    The sample is chosen from the narrow label table, so only its documents' texts
    are read further.  Labels other than 0 and 1 and null ids are left out;
    repeated labels of a document count once, the largest.
    """
    known = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    if usable is not None:
        known = known.filter(usable)
    chosen = (
        known.join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def collect_examples(sample: DataFrame, columns: Callable[[pa.Array], list[pa.Array]], schema: str) -> pa.Table:
    """Feature lists of a bounded sample, in a fixed order; executors do the extraction."""
    ship_package(sample.sparkSession)

    def extract(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], *columns(batch["text"])], names=names)

    names = [part.split()[0] for part in f"doc_id bigint,label int,{schema}".split(",")]
    return sample.mapInArrow(extract, f"doc_id bigint,label int,{schema}").toArrow().sort_by([("doc_id", "ascending")])


def score_texts(docs: DataFrame, model: Model, features: Features, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``, the probability of label 1, to every row; nulls score as empty texts.

    A column of that name is replaced.  The weights go to the executors once, by a
    broadcast of fixed size.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        parts = [shared.value.scores(*features(part)) for part in byte_slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(score, scored(F.col(text)))


def keep_by_score(docs: DataFrame, model: Model, features: Features, least: float = 0.0, below: float = 2.0) -> DataFrame:
    """The rows whose text scores at least ``least`` and less than ``below``, with their own columns only."""
    scored = score_texts(docs, model, features, score="__score")
    return scored.filter((F.col("__score") >= least) & (F.col("__score") < below)).drop("__score")


def lists(indices: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Feature numbers as one list per text."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(indices))


def byte_slices(texts: pa.Array, limit: int = 4 << 20) -> Sequence[pa.Array]:
    """Cut an array of texts into runs of about ``limit`` bytes, to bound temporary arrays."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    cuts = [0, *np.flatnonzero(np.diff(sizes // limit)) + 1, len(texts)]
    return [texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a]
