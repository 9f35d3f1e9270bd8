"""Per-key validation of event sequences against a finite state machine.

For every key (a device address) the events are read in order; a legal
event moves the key to the next state, an illegal one raises an alert and
leaves the state unchanged, and reaching a state without exits (terminal)
counts a completion and starts the key over in the initial state.

The sequential walk is parallelised with function composition.  An event is a
function from states to states, and composing functions is associative, so
the walk over a long sequence can be cut anywhere:

1. Events are grouped into bounded blocks (a range of the ordering column,
   times a hash bucket of the key).  Inside a block, a segmented prefix scan
   (pointer doubling, vectorised with numpy) gives, for every possible start
   state, the end state and the alert and completion counts of each key's run.
2. Per key, the block summaries are composed in order (the same scan, over
   a table with one row per key and block, hash-partitioned by key and sorted,
   streamed through Arrow batches with the key's composed map carried from one
   batch to the next) to get each block's true start state.
3. Blocks are replayed from their true start state to emit the alerts.

No key is ever processed by a single task end to end, however many events it
carries: a hot key is spread over its blocks, and only its small per-block
summaries meet in step 2.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scan import keyed_prefix
from rivulet.session import ship_package

# Device protocol: states, event types and legal transitions (state, event) -> next state.
STATES = ["Initial", "W", "X", "Y", "Z"]
EVENT_TYPES = ["a", "b", "c", "d", "e", "f", "g"]
TRANSITIONS = {
    ("Initial", "b"): "W",
    ("Initial", "c"): "X",
    ("W", "b"): "Y",
    ("X", "d"): "Z",
    ("X", "b"): "Y",
    ("Y", "e"): "Z",
    ("Z", "g"): "Terminal",
}
TERMINAL = "Terminal"


class Machine:
    """Transition tables of a machine whose terminal state restarts at the first state."""

    def __init__(self, states: Sequence[str] = STATES, events: Sequence[str] = EVENT_TYPES,
                 transitions: dict[tuple[str, str], str] = TRANSITIONS, terminal: str = TERMINAL):
        self.states, self.events = list(states), list(events)
        n_s, n_e = len(self.states), len(self.events)
        self.next = np.tile(np.arange(n_s, dtype=np.int8)[:, None], (1, n_e))
        self.alert = np.ones((n_s, n_e), dtype=np.int8)
        self.done = np.zeros((n_s, n_e), dtype=np.int8)
        for (src, ev), dst in transitions.items():
            i, j = self.states.index(src), self.events.index(ev)
            self.alert[i, j] = 0
            if dst == terminal:
                self.next[i, j], self.done[i, j] = 0, 1
            else:
                self.next[i, j] = self.states.index(dst)


def segmented_compose(funcs: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Inclusive prefix composition of state maps within segments.

    ``funcs[i][s]`` is the state after step i from state s; the result's row i
    is the map of steps seg_start..i.  Segments are contiguous runs of equal
    ``segment`` values.
    """
    p = funcs.copy()
    n, k = len(p), 1
    while k < n:
        same = segment[k:] == segment[:-k]
        if not same.any():
            break
        composed = np.take_along_axis(p[k:], p[:-k], axis=1)
        tail = p[k:]
        tail[same] = composed[same]
        k *= 2
    return p


def _states_before(prefix: np.ndarray, first: np.ndarray) -> np.ndarray:
    n_s = prefix.shape[1]
    before = np.empty_like(prefix)
    before[1:] = prefix[:-1]
    before[first] = np.arange(n_s, dtype=prefix.dtype)
    return before


def _segments(keys: np.ndarray):
    first = np.ones(len(keys), dtype=bool)
    first[1:] = keys[1:] != keys[:-1]
    starts = np.flatnonzero(first)
    ends = np.append(starts[1:], len(keys)) - 1
    seg = np.cumsum(first)
    return first, starts, ends, seg


def summary_schema(n_states: int) -> str:
    cols = ["key long", "block long", "events long", "last_order long"]
    cols += [f"end{s} int" for s in range(n_states)]
    cols += [f"alerts{s} long" for s in range(n_states)]
    cols += [f"done{s} long" for s in range(n_states)]
    return ", ".join(cols)


def _summarise(m: Machine):
    n_s = len(m.states)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["key", "ord"], kind="stable")
        keys = pdf["key"].to_numpy()
        ev = pdf["ev"].to_numpy().astype(np.int64)
        first, starts, ends, seg = _segments(keys)
        prefix = segmented_compose(m.next[:, ev].T.copy(), seg)
        before = _states_before(prefix, first)
        alerts = np.add.reduceat(m.alert[before, ev[:, None]].astype(np.int64), starts, axis=0)
        done = np.add.reduceat(m.done[before, ev[:, None]].astype(np.int64), starts, axis=0)
        out = {"key": keys[starts], "block": pdf["block"].to_numpy()[starts],
               "events": (ends - starts + 1).astype(np.int64), "last_order": pdf["ord"].to_numpy()[ends]}
        for s in range(n_s):
            out[f"end{s}"] = prefix[ends, s].astype(np.int32)
        for s in range(n_s):
            out[f"alerts{s}"] = alerts[:, s]
        for s in range(n_s):
            out[f"done{s}"] = done[:, s]
        return pd.DataFrame(out)

    return run


COMPOSED_SCHEMA = ("key long, block long, start int, end int, events long, alerts long, done long, "
                   "last_order long")


def _compose(m: Machine):
    """Compose block summaries per key in block order, streaming over sorted Arrow batches.

    Rows arrive sorted by (key, block) within a partition; a key may continue
    into the next batch, so the composed map of the key so far is carried over
    as a leading pseudo-row.  Memory stays bounded by the batch size.
    """
    n_s = len(m.states)
    end_cols = [f"end{s}" for s in range(n_s)]
    alert_cols = [f"alerts{s}" for s in range(n_s)]
    done_cols = [f"done{s}" for s in range(n_s)]

    def run(batches):
        carry_key, carry_map = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf["key"].to_numpy()
            maps = pdf[end_cols].to_numpy().astype(np.int64)
            lead = carry_key is not None and keys[0] == carry_key
            if lead:
                keys = np.concatenate([[carry_key], keys])
                maps = np.concatenate([carry_map[None, :], maps])
            first, _, _, seg = _segments(keys)
            prefix = segmented_compose(maps, seg)
            before = _states_before(prefix, first)
            if lead:
                prefix, before = prefix[1:], before[1:]
            carry_key, carry_map = keys[-1], prefix[-1].copy()
            start = before[:, 0]  # every key begins in the first state
            rows = np.arange(len(pdf))
            yield pd.DataFrame({
                "key": pdf["key"].to_numpy(), "block": pdf["block"].to_numpy(), "start": start.astype(np.int32),
                "end": maps[-len(pdf):][rows, start].astype(np.int32), "events": pdf["events"].to_numpy(),
                "alerts": pdf[alert_cols].to_numpy()[rows, start].astype(np.int64),
                "done": pdf[done_cols].to_numpy()[rows, start].astype(np.int64),
                "last_order": pdf["last_order"].to_numpy()})

    return run


def _emit(m: Machine, every: bool):
    def run(events: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
        if events.empty:
            return pd.DataFrame({"key": [], "ord": [], "state": [], "ev": [], "legal": []})
        events = events.sort_values(["key", "ord"], kind="stable")
        keys = events["key"].to_numpy()
        ev = events["ev"].to_numpy().astype(np.int64)
        first, starts_idx, ends, seg = _segments(keys)
        prefix = segmented_compose(m.next[:, ev].T.copy(), seg)
        before = _states_before(prefix, first)
        start_of = dict(zip(starts["key"].to_numpy().tolist(), starts["start"].to_numpy().tolist()))
        seg_start = np.array([start_of.get(k, 0) for k in keys[starts_idx]], dtype=np.int64)
        per_row_start = np.repeat(seg_start, ends - starts_idx + 1)
        state = before[np.arange(len(ev)), per_row_start]
        legal = m.alert[state, ev] == 0
        hit = legal | ~legal if every else ~legal
        return pd.DataFrame({"key": keys[hit], "ord": events["ord"].to_numpy()[hit], "state": state[hit].astype(np.int32),
                             "ev": ev[hit].astype(np.int32), "legal": legal[hit]})

    return run


def _blocks(events: DataFrame, key: str, order: str, event: str, block_size: int, buckets: int) -> DataFrame:
    return events.select(
        F.col(key).cast("long").alias("key"), F.col(order).cast("long").alias("ord"),
        F.col(event).cast("int").alias("ev"),
        (F.col(order) / block_size).cast("long").alias("block"),
        F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(buckets)).alias("bucket"))


def _default_buckets(df: DataFrame, buckets: int | None) -> int:
    """Hash buckets per block: by default one per shuffle partition of the session."""
    if buckets:
        return buckets
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _stored_blocks(stored: DataFrame, m: Machine) -> DataFrame:
    """Stored states (key, state name) as blocks before all others, which lead from any state to the stored one."""
    names = F.array(*[F.lit(s) for s in m.states])
    state = F.coalesce(F.array_position(names, F.col("state")).cast("int") - 1, F.lit(0))
    states = range(len(m.states))
    return stored.select(
        F.col("key").cast("long").alias("key"), F.lit(-1).cast("long").alias("block"), F.lit(0).cast("long").alias("events"),
        F.lit(None).cast("long").alias("last_order"), *[state.alias(f"end{s}") for s in states],
        *[F.lit(0).cast("long").alias(f"{count}{s}") for count in ("alerts", "done") for s in states])


def _summary_from_blocks(blocks: DataFrame, m: Machine, compose_buckets: int, stored: DataFrame | None = None) -> DataFrame:
    summaries = blocks.groupBy("bucket", "block").applyInPandas(_summarise(m), summary_schema(len(m.states)))
    if stored is not None:
        summaries = summaries.unionByName(_stored_blocks(stored, m))
    ordered = summaries.repartition(compose_buckets, "key").sortWithinPartitions("key", "block")
    return ordered.mapInPandas(_compose(m), COMPOSED_SCHEMA)


def run_summary(events: DataFrame, key: str, order: str, event: str, machine: Machine | None = None,
                block_size: int = 1 << 20, buckets: int | None = None,
                compose_buckets: int | None = None) -> DataFrame:
    """Per key and block: the block's true start and end state, events, alerts, completions, last order.

    ``event`` holds the event's index in the machine's event list.  Blocks
    are ``block_size`` consecutive values of ``order`` times ``buckets`` hash
    buckets of the key; block summaries are composed in ``compose_buckets``
    groups of keys.  Both bucket counts default to the session's shuffle
    partitions, so they grow with the cluster.
    """
    ship_package(events.sparkSession)
    m = machine or Machine()
    b = _blocks(events, key, order, event, block_size, _default_buckets(events, buckets))
    return _summary_from_blocks(b, m, _default_buckets(events, compose_buckets))


def key_totals(summary: DataFrame, machine: Machine | None = None) -> DataFrame:
    """Per key: final state name, events, alerts, completions and the last order value."""
    m = machine or Machine()
    names = F.array(*[F.lit(s) for s in m.states])
    agg = summary.groupBy("key").agg(
        F.max_by("end", "block").alias("_end"), F.sum("events").alias("events"), F.sum("alerts").alias("alerts"),
        F.sum("done").alias("completions"), F.max("last_order").alias("last_order"))
    return agg.select("key", F.element_at(names, F.col("_end") + 1).alias("state"), "events", "alerts",
                      "completions", "last_order")


def walk(events: DataFrame, key: str, order: str, event: str, machine: Machine | None = None, stored: DataFrame | None = None,
         every: bool = True, block_size: int = 1 << 20, buckets: int | None = None,
         compose_buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Each event with the state it met and whether it was legal, and the summary of the blocks.

    Columns: key, order value (``ord``), state name, event name, ``legal``.  Without
    ``every`` only illegal events are returned.  ``stored`` (key, state) holds the states
    in which earlier events left the keys.  The events are shuffled into blocks once;
    the block summaries and the replay both read that one shuffle.
    """
    ship_package(events.sparkSession)
    m = machine or Machine()
    n_buckets = _default_buckets(events, buckets)
    b = _blocks(events, key, order, event, block_size, n_buckets)
    summary = _summary_from_blocks(b, m, _default_buckets(events, compose_buckets), stored)
    starts = summary.where("block >= 0").select("key", "block", "start", F.pmod(F.xxhash64(F.col("key")), F.lit(n_buckets)).alias("bucket"))
    raw = b.groupBy("bucket", "block").cogroup(starts.groupBy("bucket", "block")).applyInPandas(
        _emit(m, every), "key long, ord long, state int, ev int, legal boolean")
    states, evs = (F.array(*[F.lit(x) for x in names]) for names in (m.states, m.events))
    named = raw.select("key", "ord", F.element_at(states, F.col("state") + 1).alias("state"),
                       F.element_at(evs, F.col("ev") + 1).alias("event"), "legal")
    return named, summary


def alerts(events: DataFrame, key: str, order: str, event: str, machine: Machine | None = None,
           block_size: int = 1 << 20, buckets: int | None = None, compose_buckets: int | None = None) -> DataFrame:
    """One row per illegal event: key, order value, state name and event name."""
    return walk(events, key, order, event, machine, None, False, block_size, buckets, compose_buckets)[0].drop("legal")


def runs(events: DataFrame, key: str, order: str, event: str, machine: Machine | None = None, chunk: int = 1 << 16) -> DataFrame:
    """Each key's ways through the machine, from the event that leaves the first state to the one that ends in the last.

    Columns: key, ``first_order``, ``last_order`` (null while the run is open), ``path``
    (the names of its legal events, joined) and ``alerts``.  A run is named by the order
    value of its first event, which a chunked scan carries on to the run's other events,
    so a key with very many events is spread over tasks.
    """
    m = machine or Machine()
    steps = walk(events, key, order, event, m)[0]
    ends = F.array(*[F.struct(F.lit(m.states[s]).alias("state"), F.lit(m.events[e]).alias("event")) for s, e in zip(*np.nonzero(m.done))])
    begins = F.when(F.col("legal") & (F.col("state") == m.states[0]), F.col("ord"))
    named = keyed_prefix(steps, ["key"], ["ord"], [F.floor(F.col("ord") / chunk)], {"first_order": begins}, how="max")
    inside = named.where((F.col("state") != m.states[0]) | F.col("legal"))
    ending = F.col("legal") & F.array_contains(ends, F.struct("state", "event"))
    legal = F.sort_array(F.collect_list(F.when(F.col("legal"), F.struct("ord", "event"))))
    return inside.groupBy("key", "first_order").agg(
        F.max(F.when(ending, F.col("ord"))).alias("last_order"), F.array_join(legal["event"], "").alias("path"),
        F.count_if(~F.col("legal")).alias("alerts"))
