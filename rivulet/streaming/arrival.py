"""Pricing facts as they arrive: an as-of join of two streams on the time of arrival.

A fact takes the version of its key that was newest when it arrived.  The two streams
don't run in step, so facts wait in the state until the versions have moved past their
time; versions that no waiting or future fact can ask for are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.joins import asof_join, latest_versions
from rivulet.streaming import ledger
from rivulet.streaming.incremental import Step, Tables

Decode = Callable[[DataFrame], DataFrame]


def _matched(facts: DataFrame, versions: DataFrame, key: str, time: str, value: str) -> DataFrame:
    return asof_join(facts, versions, [key], time, time, [value], ["msg_offset"], how="left")


def arrival_join_step(decode_facts: Decode, decode_versions: Decode, key: str, time: str, value: str, slack: str = "1 minute") -> Step:
    """Match the feed ``facts`` with the feed ``versions``; both have ``msg_offset``, ``key`` and the arrival ``time``.

    Output are the facts with ``v_msg_offset`` and ``v_<value>``, null without a version.
    Messages may be out of order by up to ``slack``.
    """

    def step(tables: Tables, batch: DataFrame) -> DataFrame:
        taken = tables.before("taken")
        fresh = ledger.untaken(batch, taken, ["feed"])
        tables.save("taken", ledger.extended(taken, batch, ["feed"]))
        rows = {"facts": decode_facts(fresh.where("feed = 'facts'")), "versions": decode_versions(fresh.where("feed = 'versions'"))}
        for name in rows:
            old = tables.before(name)
            rows[name] = tables.save(f"open_{name}", rows[name] if old is None else rows[name].unionByName(old))
        newest, old = rows["facts"].agg(F.max(time).alias("time")), tables.before("newest_fact")
        newest = tables.save("newest_fact", newest if old is None else newest.unionByName(old).agg(F.max("time").alias("time")))
        passed, asked = (r[0] for r in (
            rows["versions"].agg(F.max(time) - F.expr(f"INTERVAL {slack}")).first(), newest.select(F.col("time") - F.expr(f"INTERVAL {slack}")).first()))
        ready = F.coalesce(F.col(time) < F.lit(passed), F.lit(False))
        tables.save("facts", rows["facts"].where(~ready))
        # facts to come are no older than both feeds have got, and need the newest version before that
        settled = ready & F.coalesce(F.col(time) < F.lit(asked), F.lit(False))
        known = rows["versions"].where(settled)
        columns = rows["versions"].columns
        tables.save("versions", latest_versions(known, [key], [time, "msg_offset"], columns).select(columns).unionByName(rows["versions"].where(~settled)))
        return _matched(rows["facts"].where(ready), rows["versions"], key, time, value)

    return step


def waiting_facts(tables: Tables, key: str, time: str, value: str) -> DataFrame:
    """The facts still waiting at the end of the streams, matched."""
    return _matched(tables.before("facts"), tables.before("versions"), key, time, value)
