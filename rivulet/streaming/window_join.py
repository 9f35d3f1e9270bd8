"""The windowed join of orders and rates as an exactly-once micro-batch job.

Each batch pairs its new orders with all rates of their open windows, and its new
rates with the orders of earlier batches.  Rows stay in the state until the other feed
has moved so far that any later partner would be late.  Messages that were taken
before are left out by the ledger of offsets, and lateness is judged by the largest
time of all batches, so neither redelivery nor the cut into batches changes a pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.joins import flag_late
from rivulet.sources.feeds import decode_orders, decode_rates
from rivulet.streaming import ledger
from rivulet.streaming.incremental import Step, Tables

PAIRS = ("order_offset bigint, rate_offset bigint, order_ts_ms bigint, category string, subcategory int, currency string, "
         "price int, rate_ts_ms bigint, rate_currency string, rate int, window_start_ms bigint, amount bigint")


def _pairs(orders: DataFrame, rates: DataFrame) -> DataFrame:
    o = orders.select(F.col("msg_offset").alias("order_offset"), F.col("ts_ms").alias("order_ts_ms"), "category", "subcategory", "currency",
                      "price", F.col("window_start").alias("window_start_ms"))
    r = rates.select(F.col("msg_offset").alias("rate_offset"), F.col("ts_ms").alias("rate_ts_ms"), F.col("currency").alias("rate_currency"),
                     "rate", F.col("window_start").alias("_window"))
    both = o.join(r, (F.col("currency") == F.col("rate_currency")) & (F.col("window_start_ms") == F.col("_window")))
    return both.withColumn("amount", F.col("price").cast("bigint") * F.col("rate")).select(*[c.split()[0] for c in PAIRS.split(", ")])


def window_join_step(window_ms: int, order_delay_ms: int, rate_delay_ms: int) -> Step:
    """The job's step over the feeds ``orders`` and ``rates``; its rows have the columns of ``PAIRS``."""
    feeds = {"orders": (decode_orders, order_delay_ms), "rates": (decode_rates, rate_delay_ms)}

    def step(tables: Tables, batch: DataFrame) -> DataFrame:
        taken = tables.before("taken")
        fresh = ledger.untaken(batch, taken, ["feed"])
        times = tables.before("times")
        seen = {r["feed"]: r["seen"] for r in times.collect()} if times is not None else {}
        new, old = {}, {}
        for name, (decode, delay) in feeds.items():
            rows = flag_late(decode(fresh.where(F.col("feed") == name)).rows, "msg_offset", "ts_ms", window_ms, delay, seen_before=seen.get(name))
            new[name] = tables.save(f"new_{name}", rows.where(~F.col("late")).drop("late", "max_seen"))
            old[name] = tables.before(name)
            latest = new[name].agg(F.max("ts_ms")).first()[0]  # the latest row is never late
            seen[name] = max((t for t in (latest, seen.get(name)) if t is not None), default=None)
        tables.save("taken", ledger.extended(taken, batch, ["feed"]))
        tables.save("times", batch.sparkSession.createDataFrame(list(seen.items()), "feed string, seen bigint"))
        every = {name: rows if old[name] is None else rows.unionByName(old[name]) for name, rows in new.items()}
        for name, other in (("orders", "rates"), ("rates", "orders")):
            closed = F.col("window_start") + window_ms + feeds[other][1] <= F.lit(seen[other])
            tables.save(name, every[name].where(~F.coalesce(closed, F.lit(False))))
        pairs = _pairs(new["orders"], every["rates"])
        return pairs if old["orders"] is None else pairs.unionByName(_pairs(old["orders"], new["rates"]))

    return step
