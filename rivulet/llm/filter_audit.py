"""How document filters interact: what each removes, alone, in any order, and on average over all orders.

The filters play a game.  A coalition of filters removes the documents that fail at
least one of them, and the Hart-Mas-Colell potential of a coalition is the number it
removes plus the potentials of the coalitions that lack one member, divided by its
size.  A filter's Shapley value, its mean share over all orders, is the potential of
all filters less the potential without it.  What a step removes in a given order is
the difference between two coalitions.

Spark reduces the documents to one count for each part and combination of failures,
at most ``2^filters`` rows a part, and everything else follows from these.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import ship_package

WORD_GAP = r"[\x20\x09-\x0D]+"
#: Parts whose rows are made together.
PARTS_TOGETHER = 256


def potentials(removed: np.ndarray) -> np.ndarray:
    """Potentials of all coalitions, times the number of orders; ``removed`` has a row for each coalition.

    Coalition ``c`` holds filter ``i`` if bit ``i`` of ``c`` is set.  The numbers stay
    whole: a potential's denominator divides the number of orders.
    """
    filters = len(removed).bit_length() - 1
    found = factorial(filters) * removed.astype(np.int64)
    for coalition in range(1, len(removed)):
        members = [1 << i for i in range(filters) if coalition >> i & 1]
        found[coalition] = (found[coalition] + sum(found[coalition ^ member] for member in members)) // len(members)
    return found


def removals(counts: np.ndarray) -> np.ndarray:
    """Documents that each coalition removes, from the documents by their exact combination of failures."""
    coalitions = np.arange(len(counts))
    hit = (coalitions[:, None] & coalitions[None, :]) != 0
    return np.tensordot(hit.astype(np.int64), counts, axes=1)


def interactions(docs: DataFrame, part: Column, fails: Mapping[str, Column], marks: Mapping[str, Column]) -> DataFrame:
    """One row per part, order of the filters and step, zeros included.

    ``fails`` names each filter by one letter and tells whether a document fails it
    (null: it doesn't); ``marks`` are conditions on documents whose loss is of
    interest.  Columns: part, filter_order, step (from 1), kept after it, removed by it,
    redundant (fail its filter but went earlier), unique_fails (fail no other filter),
    a ``<name>_lost`` for each mark, and shapley, the filter's removals summed over all
    orders.  Null parts count as the empty string.  No documents give no rows.
    """
    ship_package(docs.sparkSession)
    letters, lost = list(fails), list(marks)
    failed = sum((F.coalesce(test, F.lit(False)).cast("int") * (1 << i) for i, test in enumerate(fails.values())), F.lit(0))
    named = docs.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), failed.alias("failed"), *[test.alias(n) for n, test in marks.items()])
    counted = named.groupBy("part", "failed").agg(F.count(F.lit(1)).alias("all"), *[F.count_if(n).alias(n) for n in lost])
    tables = counted.groupBy("part").agg(F.collect_list(F.struct("failed", "all", *lost)).alias("counts"))

    orders = ["".join(order) for order in permutations(letters)]
    member = np.array([[1 << letters.index(letter) for letter in order] for order in orders])
    after = np.cumsum(member, axis=1)
    before, full = after - member, (1 << len(letters)) - 1
    names = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *[f"{n}_lost" for n in lost], "shapley"]

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), PARTS_TOGETHER):
                some = batch.slice(k, PARTS_TOGETHER)
                counts = np.zeros((full + 1, len(some), 1 + len(lost)), np.int64)
                rows, owner = some["counts"].flatten(), np.repeat(np.arange(len(some)), some["counts"].value_lengths().to_numpy())
                counts[rows.field("failed").to_numpy(), owner] = np.stack([rows.field(n).to_numpy() for n in ["all", *lost]], axis=1)
                gone = removals(counts)
                steps = gone[after] - gone[before]  # by order, step, part and count
                every, potential = gone[..., 0], potentials(gone[..., 0])
                columns = [
                    counts[..., 0].sum(axis=0) - every[after],
                    steps[..., 0],
                    every[member] - steps[..., 0],
                    (every[full] - every[full ^ member]),
                    *[steps[..., 1 + n] for n in range(len(lost))],
                    potential[full] - potential[full ^ member],
                ]
                columns = [pa.array(np.moveaxis(c, 2, 0).ravel()) for c in columns]
                each = len(orders) * len(letters)
                yield pa.RecordBatch.from_arrays(
                    [
                        some["part"].take(pa.array(np.repeat(np.arange(len(some)), each))),
                        pa.array(orders).take(pa.array(np.tile(np.repeat(np.arange(len(orders)), len(letters)), len(some)))),
                        pa.array(np.tile(np.arange(1, len(letters) + 1, dtype=np.int32), len(some) * len(orders))),
                        *columns,
                    ],
                    names=names,
                )

    return tables.mapInArrow(audit, "part string, filter_order string, step int, " + ", ".join(f"{n} bigint" for n in names[3:]))


def document_failures(docs: DataFrame, text: str = "text") -> DataFrame:
    """doc_id and whether each whole text fails one of five common filters; nulls count as empty texts.

    ``short``: under 200 words.  ``repetitive``: under half of the words are distinct.
    ``shouting``: over 2 % of the characters are capitals A-Z.  ``symbols``: any of
    ``#$%&*|``.  ``copy``: the text equals that of a smaller doc_id; a row without a
    doc_id is no copy.  All columns of ``docs`` but the text stay, unless named like an
    added one.

    Copies are found without gathering them: texts are reduced to the smallest id by
    digest, and each document then looks for its own id among these.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(whole, WORD_GAP), "")
    capitals = F.length(F.regexp_replace(whole, "[^A-Z]+", ""))
    judged = docs.withColumns({"__words": words, "__digest": F.sha2(whole, 256)}).withColumns(
        {
            "short": F.size("__words") < 200,
            "repetitive": 100 * F.size(F.array_distinct("__words")) < 50 * F.size("__words"),
            "shouting": 100 * capitals > 2 * F.length(whole),
            "symbols": whole.rlike(r"[#$%&*|]"),
        }
    )
    judged = judged.drop("__words", text)
    firsts = docs.groupBy(F.sha2(whole, 256).alias("__digest")).agg(F.min("doc_id").alias("doc_id")).withColumn("__first", F.lit(True))
    found = judged.join(firsts, ["doc_id", "__digest"], "left")
    return found.withColumn("copy", F.col("doc_id").isNotNull() & F.col("__first").isNull()).drop("__digest", "__first")
