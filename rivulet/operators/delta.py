"""Delta-triggered windows with time eviction, per key.

For each key, in arrival order: the first reading is the anchor and does not
fire; a reading whose measure exceeds the anchor's by more than ``threshold``
fires and becomes the anchor.  Readings are buffered; on a firing, readings
whose time is at or before the newest buffered time minus ``retention`` are
evicted for good, and the buffered reading with the largest value (the
earliest on ties) is reported with the firing time.

Firings depend on each other, yet a key with most of the readings is spread over
tasks.  Each key's readings are cut into chunks, and three steps follow:

1. A chunk is summarised for every anchor that may reach it.  An anchor lies within
   ``threshold`` of the largest measure before the chunk, so few readings can be the
   chunk's first firing; for each of them the summary holds the anchor left at the end.
2. Per key, the summaries are composed in order, which gives each chunk its true anchor
   and the earlier readings that it may still report.  Only keys that cross a chunk's
   border take part: at most two a chunk.
3. Every chunk is scanned from there, on its own.

All steps read Arrow batches and hold only the readings that can still be reported.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators.scan import range_chunks
from rivulet.session import ship_package


def _new_tops(measure: np.ndarray, floor: float) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the readings that exceed ``floor`` and all readings before them."""
    top = np.maximum.accumulate(np.r_[floor, measure])
    places = np.flatnonzero(top[1:] > top[:-1])
    return places, measure[places]


def _first_beyond(tops: np.ndarray, anchors: np.ndarray, threshold: float) -> np.ndarray:
    """For each anchor, the place of the first of the rising ``tops`` that fires; their number if none does."""
    fires = lambda at: tops[np.clip(at, 0, len(tops) - 1)] - anchors > threshold
    at = np.searchsorted(tops, anchors + threshold, side="right")
    while (early := (at > 0) & fires(at - 1)).any():  # the sum may be rounded; the difference decides
        at = at - early
    while (late := (at < len(tops)) & ~fires(at)).any():
        at = at + late
    return at


def _last_firings(tops: np.ndarray, threshold: float) -> np.ndarray:
    """The measure of the last firing in the chain that starts at each top, by pointer doubling."""
    following = _first_beyond(tops, tops, threshold)
    jump = np.where(following < len(tops), following, np.arange(len(tops)))
    while (further := jump[jump]).tolist() != jump.tolist():
        jump = further
    return tops[jump]


class _Summary:
    """The anchor that a chunk leaves behind, for each anchor that may reach it.

    An anchor fires first at the first of ``entries`` that exceeds it by more than the
    threshold, and the one of ``exits`` at that place is left.  If no entry does, it stays.
    """

    def __init__(self, threshold: float, reached: float):
        self.threshold, self.reached, self.top = threshold, reached, reached
        self.entries, self.exits, self.complete = np.empty(0), np.empty(0), False

    def add(self, measure: np.ndarray) -> None:
        _, tops = _new_tops(measure, self.top)
        if not len(tops):
            return
        self.top, last = tops[-1], _last_firings(tops, self.threshold)
        at = _first_beyond(tops, self.exits, self.threshold)
        self.exits = np.where(at < len(tops), last[np.minimum(at, len(tops) - 1)], self.exits)
        if not self.complete:
            end = int(_first_beyond(tops, np.array([self.reached]), self.threshold)[0])
            self.complete = end < len(tops)
            self.entries, self.exits = np.r_[self.entries, tops[:end + 1]], np.r_[self.exits, last[:end + 1]]
        needed = np.r_[self.exits[1:] != self.exits[:-1], True]
        self.entries, self.exits = self.entries[needed], self.exits[needed]


@dataclass(frozen=True)
class DeltaTrigger:
    """The columns that the trigger reads, and its limits; see the module's description."""

    key: str
    order: tuple[str, ...]
    measure: str
    time: str
    value: str
    threshold: float
    retention: int

    def __post_init__(self) -> None:
        if self.threshold < 0 or self.retention <= 0:
            raise ValueError("threshold must not be negative and retention must be positive")

    def advance(self, readings: DataFrame, carried: DataFrame | None = None, carry: bool = True) -> DataFrame:
        """Firings of ``readings``, and with ``carry`` what readings that follow them need to know.

        Returns the columns of ``readings``, ``fire_<time>`` and ``_anchor``.  Reported readings
        have the first of the two; the others have the second and are the next call's ``carried``.
        Readings without a key, measure, time or value take no part.
        """
        ship_package(readings.sparkSession)
        key, columns = self.key, readings.columns
        usable = readings.dropna(subset=[key, self.measure, self.time, self.value])
        rows = range_chunks(usable, [key], self.order, name="_chunk").withColumn("_anchor", F.lit(None).cast("double"))
        if carried is not None:
            first = rows.groupBy(key).agg(F.min("_chunk").alias("_chunk"))
            earlier = carried.select(*columns, "_anchor").join(first, key, "left").fillna(-1, ["_chunk"])
            rows = rows.unionByName(earlier)
        along = Window.partitionBy(key).orderBy("_chunk")
        extents = rows.groupBy(key, "_chunk").agg(F.max(F.greatest(F.col(self.measure).cast("double"), "_anchor")).alias("_top")).select(
            key, "_chunk", F.max("_top").over(along.rowsBetween(Window.unboundedPreceding, -1)).alias("_reached"),
            F.lead("_chunk").over(along).isNotNull().alias("_goes_on"))
        # at most two keys cross the borders of a chunk, so this side has no more than two rows a chunk
        crossing = F.broadcast(extents.where(F.col("_reached").isNotNull() | F.col("_goes_on")))
        rows = rows.join(crossing, [key, "_chunk"], "left").fillna(False, ["_goes_on"])

        summary_schema = T.StructType([*rows.schema, T.StructField("_entry", T.DoubleType())])
        summaries = self._in_order(rows.where(F.col("_reached").isNotNull() | F.col("_goes_on"))).mapInPandas(self._summaries, summary_schema)
        starts = summaries.groupBy(key).applyInPandas(lambda rows: self._compose(rows), rows.schema)
        fire = T.StructField(f"fire_{self.time}", readings.schema[self.time].dataType)
        schema = T.StructType([*readings.schema, fire, T.StructField("_anchor", T.DoubleType())])
        return self._in_order(rows.unionByName(starts)).mapInPandas(lambda batches: self._scan(batches, columns, carry), schema)

    def _in_order(self, rows: DataFrame) -> DataFrame:
        """Each chunk of a key in one task: first what is carried into it, then its own readings."""
        place = [self.key, "_chunk", F.col("_anchor").isNull(), *self.order]
        return rows.repartition(self.key, "_chunk").sortWithinPartitions(*place)

    def _cut(self, batch: pd.DataFrame) -> Iterator[tuple[tuple, pd.DataFrame]]:
        keys, chunks = batch[self.key].to_numpy(), batch["_chunk"].to_numpy()
        ends = np.flatnonzero((keys[1:] != keys[:-1]) | (chunks[1:] != chunks[:-1])) + 1
        for a, b in zip([0, *ends], [*ends, len(batch)]):
            yield (keys[a], chunks[a]), batch.iloc[a:b]

    def _live(self, rows: pd.DataFrame) -> pd.DataFrame:
        """The readings that a later firing can still report, in order: no later one is as good and as new."""
        time = rows[self.time].to_numpy(dtype="int64")
        rows = rows[time > time.max() - self.retention]
        time, value = rows[self.time].to_numpy(dtype="int64"), rows[self.value].to_numpy()
        rank = np.empty(len(rows), dtype="int64")
        rank[np.lexsort((-np.arange(len(rows)), value))] = np.arange(len(rows))
        newest_first = np.lexsort((-rank, -time))
        ranks = rank[newest_first]
        return rows.iloc[np.sort(newest_first[np.maximum.accumulate(ranks) == ranks])]

    def _fire(self, anchor: float | None, buffer: pd.DataFrame | None, rows: pd.DataFrame) -> tuple[float, pd.DataFrame, pd.DataFrame]:
        """The anchor and buffer after ``rows``, and the readings that their firings report."""
        given = rows["_anchor"].to_numpy()
        own = int(np.isnan(given).argmax()) if np.isnan(given).any() else len(rows)
        if own:
            anchor = given[0]
        measure = rows[self.measure].to_numpy(dtype="float64")[own:]
        if anchor is None:
            anchor = measure[0]
        held = 0 if buffer is None else len(buffer)
        frame = rows if buffer is None else pd.concat([buffer, rows])
        places, tops = _new_tops(measure, anchor)
        fires = []
        if len(tops):
            following = _first_beyond(tops, tops, self.threshold)
            at = int(_first_beyond(tops, np.array([anchor]), self.threshold)[0])
            while at < len(tops):
                fires.append(held + own + int(places[at]))
                anchor, at = tops[at], int(following[at])
        time, value = frame[self.time].to_numpy(dtype="int64"), frame[self.value].to_numpy()
        newest, low, chosen = np.maximum.accumulate(time), 0, []
        for at in fires:
            cutoff = newest[at] - self.retention
            while time[low] <= cutoff:
                low += 1
            live = low + np.flatnonzero(time[low:at + 1] > cutoff)
            chosen.append(live[value[live].argmax()])
        return anchor, self._live(frame), frame.iloc[chosen].assign(**{f"fire_{self.time}": time[fires], "_anchor": np.nan})

    def _summaries(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Per chunk: the readings that may be reported later, and one row for each entry and its exit."""
        place = summary = anchor = buffer = None

        def told() -> Iterator[pd.DataFrame]:
            if place is not None:
                entries, exits = (np.array([np.inf]), np.array([anchor])) if summary is None else (summary.entries, summary.exits)
                yield buffer.assign(_entry=np.nan)
                yield buffer.iloc[np.zeros(len(entries), dtype=int)].assign(_entry=entries, _anchor=exits)

        for batch in batches:
            for here, rows in self._cut(batch) if len(batch) else ():
                if here != place:
                    yield from told()
                    reached = rows["_reached"].iloc[0]
                    place, anchor, buffer = here, None, None
                    summary = None if np.isnan(reached) else _Summary(self.threshold, reached)
                if summary is None:
                    anchor, buffer, _ = self._fire(anchor, buffer, rows)
                else:
                    summary.add(rows[self.measure].to_numpy(dtype="float64"))
                    buffer = self._live(rows if buffer is None else pd.concat([buffer, rows]))
        yield from told()

    def _compose(self, summaries: pd.DataFrame) -> pd.DataFrame:
        """For every chunk of a key but the first, the readings carried into it with the anchor that reaches it."""
        anchor, buffer, starts = 0.0, None, [summaries.iloc[:0]]
        for chunk, rows in summaries.groupby("_chunk"):
            if buffer is not None:
                starts.append(buffer.assign(_chunk=chunk, _anchor=anchor))
            steps = rows[rows["_entry"].notna()].sort_values("_entry")
            fires = steps["_entry"].to_numpy() - anchor > self.threshold
            if fires.any():
                anchor = steps["_anchor"].iloc[int(fires.argmax())]
            later = rows[rows["_entry"].isna()].sort_values(list(self.order), kind="stable")
            buffer = self._live(later if buffer is None else pd.concat([buffer, later]))
        return pd.concat(starts).drop(columns="_entry")

    def _scan(self, batches: Iterator[pd.DataFrame], columns: Sequence[str], carry: bool) -> Iterator[pd.DataFrame]:
        place = anchor = buffer = goes_on = None
        fire, closed = f"fire_{self.time}", []

        def close() -> None:
            if carry and place is not None and not goes_on:
                closed.append(buffer.assign(**{fire: None, "_anchor": anchor}))

        for batch in batches:
            reports = []
            for here, rows in self._cut(batch) if len(batch) else ():
                if here != place:
                    close()
                    place, anchor, buffer = here, None, None
                anchor, buffer, reported = self._fire(anchor, buffer, rows)
                goes_on = rows["_goes_on"].iloc[-1]
                reports.append(reported)
            for rows in (reports, closed):
                if rows:
                    yield pd.concat(rows)[[*columns, fire, "_anchor"]]
            closed.clear()
        close()
        if closed:
            yield pd.concat(closed)[[*columns, fire, "_anchor"]]


def delta_windows(df: DataFrame, key: str, order: Sequence[str], measure: str, time: str, value: str,
                  threshold: float, retention: int, columns: Sequence[str]) -> DataFrame:
    """Firings of the delta trigger: the reported reading's ``columns`` plus ``fire_<time>``."""
    trigger = DeltaTrigger(key, tuple(order), measure, time, value, threshold, retention)
    keep = list(dict.fromkeys([key, *order, measure, time, value, *columns]))
    return trigger.advance(df.select(*keep), carry=False).select(*columns, f"fire_{time}")
