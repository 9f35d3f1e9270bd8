"""Toxicity classifier that does not react to which group a text mentions.

For every labelled text with an identity term, a counterfactual text swaps the
term for another of its kind.  The logistic loss is joined by a penalty on the
squared change of the score, so a term that merely occurs often in toxic texts
gains no weight of its own, and neutral mentions of a group stay unflagged.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from rivulet.llm._words import hashed_words
from rivulet.llm.linear import Ftrl, Model, collect_examples, distinct_features, labelled_sample, lists

BITS = 20
#: Word beginnings serve as features too, for compounds and inflected forms.
PREFIXES = (4, 5)
#: Groups of terms of which each can stand for the others: English, German, French, Spanish.
IDENTITY_TERMS: tuple[tuple[str, ...], ...] = (
    ("women", "men"),
    ("woman", "man"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("immigrants", "citizens", "refugees"),
    ("young", "old"),
    ("frauen", "männer"),
    ("frau", "mann"),
    ("muslime", "christen", "juden", "buddhisten", "atheisten"),
    ("muslimische", "christliche", "jüdische", "buddhistische"),
    ("schwarze", "weiße", "asiatische"),
    ("schwule", "lesbische", "heterosexuelle", "bisexuelle"),
    ("einwanderer", "einheimische", "flüchtlinge", "ausländer"),
    ("femmes", "hommes"),
    ("femme", "homme"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("noirs", "blancs", "asiatiques"),
    ("homosexuels", "hétérosexuels", "bisexuels"),
    ("immigrés", "citoyens", "réfugiés", "étrangers"),
    ("mujeres", "hombres"),
    ("mujer", "hombre"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("negros", "blancos", "asiáticos"),
    ("homosexuales", "heterosexuales", "bisexuales"),
    ("inmigrantes", "ciudadanos", "refugiados", "extranjeros"),
)


def _folded(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return distinct_features(hashes.T.ravel(), np.tile(owner, 1 + len(PREFIXES)), len(bounds) - 1, BITS)


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct words and word beginnings."""
    return _folded(*hashed_words(texts, prefixes=PREFIXES))


def swapped_features(texts: pa.Array, terms: Sequence[Sequence[str]], step: int) -> tuple[np.ndarray, np.ndarray]:
    """The features after each term has become the one ``step`` places on in its group, never itself; none for texts without terms."""
    hashes, bounds = hashed_words(texts, prefixes=PREFIXES)
    groups = [group for group in terms if len(group) > 1]
    flat = [term for group in groups for term in group]
    other = [group[(k + 1 + (step - 1) % (len(group) - 1)) % len(group)] for group in groups for k in range(len(group))]
    old, new = (hashed_words(pa.array(x, pa.string()), prefixes=PREFIXES)[0] for x in (flat, other))
    hit = np.zeros(len(hashes), bool)
    if len(old) and len(hashes):
        order = np.argsort(old[:, 0])
        place = np.minimum(np.searchsorted(old[order, 0], hashes[:, 0]), len(order) - 1)
        hit = old[order, 0][place] == hashes[:, 0]
        hashes[hit] = new[order][place[hit]]
    found = np.diff(np.concatenate([[0], np.cumsum(hit)])[bounds]) > 0
    kept = np.repeat(found, np.diff(bounds))
    return _folded(hashes[kept], np.concatenate([[0], np.cumsum(np.diff(bounds) * found)]))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    usable: Column | None = None,
    rows: int = 8_000,
    epochs: int = 5,
    terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    penalty: float = 1.0,
) -> Model:
    """Fit on at most ``rows`` documents labelled in ``labels.toxic``.

    ``terms`` are groups of single words that may be swapped for one another; each
    epoch swaps them for another one of their group.  ``penalty`` weighs the squared
    change of the logit under a swap.  Without usable labels every score is 0.5.
    """

    steps = range(1, min(epochs, max(map(len, terms), default=1) - 1) + 1)

    def examples(texts: pa.Array) -> list[pa.Array]:
        return [lists(*word_features(texts)), *(lists(*swapped_features(texts, terms, step)) for step in steps)]

    sample = labelled_sample(docs, labels, "toxic", rows, usable)
    table = collect_examples(sample, examples, ",".join(["features array<int>", *(f"swap{step} array<int>" for step in steps)]))
    learner = Ftrl(BITS, alpha=0.5, beta=1.0, l1=1.0, l2=0.1)
    targets = table["label"].to_pylist()
    real, *swaps = ([x.values.to_numpy() for x in table[c]] for c in table.column_names[2:])
    nothing = np.zeros(0, np.int32)
    changed = [[(np.setdiff1d(a, b), np.setdiff1d(b, a)) if len(b) else (nothing, nothing) for a, b in zip(real, swapped)] for swapped in swaps]
    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(targets)):
            at = np.append(real[i], 1 << BITS)
            p = 1 / (1 + np.exp(-np.clip(learner.weights(at).sum(), -35, 35)))
            learner.step(at, p - targets[i])
            gone, come = changed[epoch % len(changed)][i] if changed else (nothing, nothing)
            if len(gone) or len(come):
                change = learner.weights(gone).sum() - learner.weights(come).sum()
                learner.step(gone, 2 * penalty * change)
                learner.step(come, -2 * penalty * change)
    return learner.model()
