"""Device event jobs: decoding binary events, state-machine alerts and per-device state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import statemachine as SM
from rivulet.operators.scan import keyed_prefix
from rivulet.plans._shared import materialized
from rivulet.plans._sql import DEVICE_EVENTS_CTE
from rivulet.session import ship_package, work_dir
from rivulet.sources.feeds import decode_device_events, dotted_quad, encode_device_events
from rivulet.sources.files import write_text
from rivulet.sources.tables import read_table
from rivulet.streaming import ledger
from rivulet.streaming.incremental import IncrementalJob, Tables, feed_batches


def events(spark: SparkSession, root: str) -> DataFrame:
    """Valid, de-duplicated device events, decoded once per application."""
    return materialized(spark, root, "device_events",
                        lambda: decode_device_events(read_table(spark, root, "device_events")).rows)


def decode_device_events_query(spark: SparkSession, root: str) -> DataFrame:
    """Valid 8-byte events labelled with the dotted-quad address; bad messages are quarantined."""
    decoded = decode_device_events(read_table(spark, root, "device_events"))
    decoded.rejects.write.mode("append").parquet(work_dir(spark, "device-quarantine"))
    return decoded.rows.select("msg_offset", "topic_partition", "address", dotted_quad(F.col("address"))
                               .alias("address_text"), "event_type")


DECODE_DEVICE_EVENTS_SQL = "WITH " + DEVICE_EVENTS_CTE + """
SELECT msg_offset, topic_partition, address, address_text, event_type FROM dev_valid"""


def export_device_events(spark: SparkSession, root: str) -> DataFrame:
    """Decoded events encoded back into 8-byte messages and written to a message folder."""
    ev = events(spark, root)
    out = ev.select("msg_offset", "address", encode_device_events().alias("value"))
    folder = work_dir(spark, "device-topic")
    out.select(F.col("msg_offset").cast("string").alias("key"), "value", "address", "msg_offset") \
        .write.mode("append").parquet(folder)
    return spark.read.parquet(folder).select("msg_offset", "address", "value")


EXPORT_DEVICE_EVENTS_SQL = "WITH " + DEVICE_EVENTS_CTE + """
SELECT v.msg_offset, v.address, r.value FROM dev_valid v JOIN dev_raw r USING (msg_offset)"""


def _ordinal_events(spark: SparkSession, root: str) -> DataFrame:
    return events(spark, root).select("address", "msg_offset", "ordinal")


def alerts_step(tables: Tables, batch: DataFrame) -> DataFrame:
    """One batch of the alert job: decode, set bad messages aside, and go on from each device's last state."""
    taken = tables.before("taken")
    tables.save("taken", ledger.extended(taken, batch))
    decoded = decode_device_events(ledger.untaken(batch, taken))
    tables.save("rejects", decoded.rejects)
    fresh = tables.save("events", decoded.rows.select("address", "msg_offset", "ordinal"))
    found, summary = SM.walk(fresh, "address", "msg_offset", "ordinal", stored=tables.before("states"), every=False)
    tables.save("states", SM.key_totals(tables.hold(summary)).select("key", "state"))
    return found


def write_alert_lines(found: DataFrame, path: str) -> None:
    """Alerts as lines 'Alert address: A, state: S, transition: T', each after its message's offset and a tab."""
    line = F.format_string("%d\tAlert address: %d, state: %s, transition: %s", "ord", F.col("key").cast("int"), "state", "event")
    write_text(found.select(line.alias("value")), path)


def state_machine_alerts(spark: SparkSession, root: str, batches: int = 2) -> DataFrame:
    """Every illegal transition of a device's event sequence, found by a job that stops after each batch and resumes.

    The rows are read back from the alert lines that the job writes.
    """
    job = IncrementalJob(spark, "device-alerts", alerts_step, write_alert_lines)
    job.feed(feed_batches({"events": read_table(spark, root, "device_events")}, ["msg_offset"], batches))
    part = lambda number: F.regexp_extract("value", r"^(\d+)\tAlert address: (-?\d+), state: (\w+), transition: (\w+)$", number)
    address = part(2).cast("int")
    return job.lines().select(part(1).cast("bigint").alias("msg_offset"), address.alias("address"), dotted_quad(address).alias("address_text"),
                              part(3).alias("state"), part(4).alias("event_type"))


def device_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every device's runs through the state machine: first event, times, path and alerts on the way."""
    ev = events(spark, root)
    found = SM.runs(ev, "address", "msg_offset", "ordinal")
    times = ev.select("msg_offset", "broker_ts")
    first, last = (times.toDF(order, name) for order, name in (("first_order", "started_at"), ("last_order", "ended_at")))
    return found.join(first, "first_order").join(last, "last_order", "left").select(
        F.col("first_order").alias("first_offset"), F.col("key").cast("int").alias("address"), "started_at", "ended_at", "path", "alerts")


def silences_step(tables: Tables, batch: DataFrame, limit_s: int = 3600) -> DataFrame:
    """One batch of the silence job: the silences within a run that ended in it.

    Those that still last are in the state table ``silent``, which each batch replaces.
    A device's last event and state are carried from batch to batch, so a silence may
    begin and end in different ones.
    """
    taken, known, newest = (tables.before(name) for name in ("taken", "devices", "newest"))
    tables.save("taken", ledger.extended(taken, batch))
    now = batch.select("broker_ts") if newest is None else batch.select("broker_ts").union(newest)
    now = tables.save("newest", now.agg(F.max("broker_ts").alias("broker_ts"))).select(F.unix_micros("broker_ts")).first()[0]
    fresh = tables.save("events", decode_device_events(ledger.untaken(batch, taken)).rows.select("address", "msg_offset", "ordinal", "broker_ts"))
    steps, summary = SM.walk(fresh, "address", "msg_offset", "ordinal", stored=None if known is None else known.select("key", "state"))

    event, silence = F.struct("msg_offset", "broker_ts"), F.expr(f"INTERVAL '{limit_s}' SECOND")
    last = fresh.groupBy(F.col("address").cast("bigint").alias("key")).agg(F.max(event).alias("last"))
    if known is not None:
        last = last.union(known.select("key", "last")).groupBy("key").agg(F.max("last").alias("last"))
    devices = tables.save("devices", SM.key_totals(summary).select("key", "state").join(last, "key"))
    lasting = devices.where((F.col("state") != "Initial") & (F.timestamp_micros(F.lit(now).cast("bigint")) > F.col("last.broker_ts") + silence))
    tables.save("silent", _silences(lasting, F.lit(None).cast("timestamp")))

    carried = None if known is None else known.select(F.col("key").cast("int").alias("address"), "last")
    after = keyed_prefix(fresh, ["address"], ["msg_offset"], [F.floor(F.col("msg_offset") / 65_536)], {"last": event}, how="max", inclusive=False, carried=carried)
    ended = after.where(F.col("broker_ts") > F.col("last.broker_ts") + silence)
    met = steps.where("state <> 'Initial'").select("key", "state", F.col("ord").alias("msg_offset"))
    return _silences(ended.join(met, "msg_offset"), F.col("broker_ts"))


def _silences(found: DataFrame, resumed_at: Column) -> DataFrame:
    return found.select(F.col("last.msg_offset").alias("last_offset"), F.col("key").cast("int").alias("address"), "state",
                        F.col("last.broker_ts").alias("silent_since"), resumed_at.alias("resumed_at"))


def stalled_devices(spark: SparkSession, root: str, batches: int = 2) -> DataFrame:
    """Devices that sent nothing for over an hour in the middle of a run, with the end of the silence if it has ended."""
    job = IncrementalJob(spark, "device-silences", silences_step)
    job.feed(feed_batches({"events": read_table(spark, root, "device_events")}, ["msg_offset"], batches))
    lasting = job.table("silent")
    return job.output("last_offset bigint, address int, state string, silent_since timestamp, resumed_at timestamp").unionByName(lasting)


_WALK_SQL = """,
seq AS (SELECT address, msg_offset, event_type,
               row_number() OVER (PARTITION BY address ORDER BY msg_offset) AS i FROM dev_valid),
walk AS (
  SELECT address, i, msg_offset, event_type, 'Initial' AS before_state,
         CASE WHEN event_type = 'b' THEN 'W' WHEN event_type = 'c' THEN 'X' ELSE 'Initial' END AS after_state,
         event_type NOT IN ('b', 'c') AS alert, false AS done
  FROM seq WHERE i = 1
  UNION ALL
  SELECT s.address, s.i, s.msg_offset, s.event_type, w.after_state,
         CASE WHEN t.nxt IS NULL THEN w.after_state WHEN t.nxt = 'Terminal' THEN 'Initial' ELSE t.nxt END,
         t.nxt IS NULL, coalesce(t.nxt = 'Terminal', false)
  FROM walk w JOIN seq s ON s.address = w.address AND s.i = w.i + 1
  LEFT JOIN (VALUES ('Initial','b','W'), ('Initial','c','X'), ('W','b','Y'), ('X','d','Z'), ('X','b','Y'),
                    ('Y','e','Z'), ('Z','g','Terminal')) AS t(st, ev, nxt)
    ON t.st = w.after_state AND t.ev = s.event_type)
"""

STATE_MACHINE_ALERTS_SQL = "WITH RECURSIVE " + DEVICE_EVENTS_CTE + _WALK_SQL + """
SELECT w.msg_offset, w.address, v.address_text, w.before_state AS state, w.event_type
FROM walk w JOIN dev_valid v USING (msg_offset) WHERE w.alert"""


DEVICE_RUNS_SQL = "WITH RECURSIVE " + DEVICE_EVENTS_CTE + _WALK_SQL + """,
named AS (SELECT w.*, e.broker_ts, max(CASE WHEN w.before_state = 'Initial' AND NOT w.alert THEN w.msg_offset END)
                   OVER (PARTITION BY w.address ORDER BY w.i) AS first_offset
          FROM walk w JOIN (SELECT DISTINCT msg_offset, broker_ts FROM device_events) e USING (msg_offset))
SELECT first_offset, address, min(broker_ts)::TIMESTAMPTZ AS started_at,
       (max(broker_ts) FILTER (WHERE done))::TIMESTAMPTZ AS ended_at,
       string_agg(event_type, '' ORDER BY i) FILTER (WHERE NOT alert) AS path, count(*) FILTER (WHERE alert) AS alerts
FROM named WHERE before_state <> 'Initial' OR NOT alert GROUP BY first_offset, address"""


STALLED_DEVICES_SQL = "WITH RECURSIVE " + DEVICE_EVENTS_CTE + _WALK_SQL + """,
timed AS (SELECT w.*, e.broker_ts, lead(e.broker_ts) OVER (PARTITION BY w.address ORDER BY w.i) AS next_ts
          FROM walk w JOIN (SELECT DISTINCT msg_offset, broker_ts FROM device_events) e USING (msg_offset))
SELECT msg_offset AS last_offset, address, after_state AS state, broker_ts AS silent_since, next_ts AS resumed_at
FROM timed WHERE after_state <> 'Initial'
  AND coalesce(next_ts, (SELECT max(broker_ts) FROM device_events)) > broker_ts + INTERVAL 3600 SECONDS"""


def _summary(spark: SparkSession, root: str) -> DataFrame:
    return SM.key_totals(SM.run_summary(_ordinal_events(spark, root), "address", "msg_offset", "ordinal"))


def device_alert_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per device: valid events and alerts, labelled with the dotted-quad address."""
    t = _summary(spark, root)
    return t.select(F.col("key").cast("int").alias("address"), dotted_quad(F.col("key")).alias("address_text"),
                    F.col("events").alias("valid_events"), "alerts")


DEVICE_ALERT_SUMMARY_SQL = "WITH RECURSIVE " + DEVICE_EVENTS_CTE + _WALK_SQL + """
SELECT w.address, any_value(v.address_text) AS address_text, count(*) AS valid_events,
       count(*) FILTER (WHERE w.alert) AS alerts
FROM walk w JOIN dev_valid v USING (msg_offset) GROUP BY w.address"""


def merge_device_state(current: DataFrame | None, batch: DataFrame, machine: SM.Machine | None = None) -> DataFrame:
    """Upsert step of the device state table: continue each device's walk from its stored state.

    The batch is summarised in blocks like any event table; each stored device
    enters as a block before the batch, so composing continues from where it stopped.
    A device's messages arrive in offset order, so those up to its ``last_offset``
    are redeliveries, and count once.
    """
    m = machine or SM.Machine()
    ship_package(batch.sparkSession)
    batch = batch.dropDuplicates(["msg_offset"])
    if current is not None:
        applied = current.select("address", F.col("last_offset").alias("_applied"))
        batch = batch.join(applied, "address", "left").where("_applied is null or msg_offset > _applied").drop("_applied")
    buckets = SM._default_buckets(batch, None)
    blocks = SM._blocks(batch, "address", "msg_offset", "ordinal", 1 << 20, buckets)
    stored = None if current is None else current.select(F.col("address").alias("key"), "state")
    composed = SM._summary_from_blocks(blocks, m, buckets, stored)
    totals = SM.key_totals(composed, m)
    if current is None:
        return totals.select(F.col("key").cast("int").alias("address"), "state",
                             F.col("events").alias("valid_events"), "alerts", "completions",
                             F.col("last_order").alias("last_offset"))
    prev = current.select(F.col("address").cast("long").alias("key"), F.col("valid_events").alias("_ev"),
                          F.col("alerts").alias("_al"), F.col("completions").alias("_co"),
                          F.col("last_offset").alias("_lo"))
    j = totals.join(prev, "key", "left")
    return j.select(F.col("key").cast("int").alias("address"), "state",
                    (F.col("events") + F.coalesce("_ev", F.lit(0))).alias("valid_events"),
                    (F.col("alerts") + F.coalesce("_al", F.lit(0))).alias("alerts"),
                    (F.col("completions") + F.coalesce("_co", F.lit(0))).alias("completions"),
                    F.greatest(F.col("last_order"), F.col("_lo")).alias("last_offset"))


def device_state_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Each device's current state and counters, upserted per micro-batch of the event stream."""
    from rivulet.streaming.upsert import upsert_stream_to_table
    return upsert_stream_to_table(spark, _ordinal_events(spark, root), merge_device_state, "device-state",
                                  batch_col="msg_offset", keys=["address"], batches=2)


DEVICE_STATE_UPSERT_SQL = "WITH RECURSIVE " + DEVICE_EVENTS_CTE + _WALK_SQL + """
SELECT address, arg_max(after_state, i) AS state, count(*) AS valid_events,
       count(*) FILTER (WHERE alert) AS alerts, count(*) FILTER (WHERE done) AS completions,
       max(msg_offset) AS last_offset
FROM walk GROUP BY address"""


def render_alert_lines(spark: SparkSession, root: str) -> DataFrame:
    """Alerts rendered as text lines and written to a text folder."""
    a = SM.alerts(_ordinal_events(spark, root), "address", "msg_offset", "ordinal")
    lines = a.select(F.col("ord").alias("msg_offset"), F.format_string(
        "Alert address: %d, state: %s, transition: %s", F.col("key").cast("int"), "state", "event").alias("line"))
    out = work_dir(spark, "alert-lines")
    write_text(lines.select(F.concat_ws("\t", F.col("msg_offset").cast("string"), "line").alias("value")), out)
    back = spark.read.text(out)
    parts = F.split("value", "\t", 2)
    return back.select(F.get(parts, 0).cast("bigint").alias("msg_offset"), F.get(parts, 1).alias("line"))


RENDER_ALERT_LINES_SQL = "WITH RECURSIVE " + DEVICE_EVENTS_CTE + _WALK_SQL + """
SELECT msg_offset, 'Alert address: ' || CAST(address AS VARCHAR) || ', state: ' || before_state || ', transition: '
       || event_type AS line
FROM walk WHERE alert"""


def approx_distinct_devices_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct device addresses with valid events per UTC hour (HyperLogLog++)."""
    ev = events(spark, root)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("broker_ts") / 3600) * 3600)
    return ev.groupBy(hour.alias("hour_start")).agg(F.approx_count_distinct("address", 0.01).alias("distinct_devices"))


def device_event_mix_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Valid events per UTC hour and event type, with the share that the state machine alerted on."""
    alerted = SM.alerts(_ordinal_events(spark, root), "address", "msg_offset", "ordinal") \
        .select(F.col("ord").alias("msg_offset"), F.lit(1).alias("alerted"))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("broker_ts") / 3600) * 3600).alias("hour_start")
    return events(spark, root).join(alerted, "msg_offset", "left").groupBy(hour, "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count("alerted").alias("alerts"),
        (F.count("alerted") / F.count(F.lit(1))).alias("alert_share"))
