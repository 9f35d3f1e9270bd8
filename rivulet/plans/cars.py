"""Car telemetry jobs over bracketed log lines (path, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.delta import DeltaTrigger
from rivulet.operators.windows import falls
from rivulet.plans._shared import materialized
from rivulet.session import work_dir
from rivulet.sources.feeds import decode_telemetry
from rivulet.sources.files import write_text
from rivulet.sources.tables import read_table
from rivulet.streaming.incremental import IncrementalJob, Tables, feed_batches
from rivulet.streaming.ledger import extended, untaken

READING_COLS = ["car_id", "speed", "distance", "ts_ms"]

_READINGS_SQL = r"""
WITH raw AS (SELECT DISTINCT path, line_no, line FROM car_lines),
inside AS (SELECT path, line_no, string_split(substr(line, 2, length(line) - 2), ',') AS p FROM raw
           WHERE starts_with(line, '(') AND ends_with(line, ')') AND length(line) >= 2),
readings AS (
  SELECT path, line_no, TRY_CAST(p[1] AS INTEGER) AS car_id, TRY_CAST(p[2] AS INTEGER) AS speed,
         TRY_CAST(p[3] AS DOUBLE) AS distance, TRY_CAST(p[4] AS BIGINT) AS ts_ms
  FROM inside
  WHERE len(p) >= 4 AND regexp_full_match(p[1], '-?[0-9]+') AND regexp_full_match(p[2], '-?[0-9]+')
    AND regexp_full_match(p[3], '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(p[4], '-?[0-9]+')
    AND TRY_CAST(p[1] AS INTEGER) IS NOT NULL AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL
    AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL)
"""


def readings(spark: SparkSession, root: str) -> DataFrame:
    """Valid, de-duplicated readings, parsed once per application."""
    return materialized(spark, root, "car_lines", lambda: decode_telemetry(read_table(spark, root, "car_lines")).rows)


def ingest_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings from the log lines; lines that do not parse go to a quarantine table."""
    decoded = decode_telemetry(read_table(spark, root, "car_lines"))
    decoded.rejects.write.mode("append").parquet(work_dir(spark, "telemetry-quarantine"))
    return decoded.rows


INGEST_TELEMETRY_SQL = _READINGS_SQL + """
SELECT path, line_no, car_id, speed, distance, ts_ms, make_timestamptz(ts_ms * 1000) AS event_time FROM readings"""


def car_top_speed_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per car: readings, top speed, distance covered and the time span."""
    return readings(spark, root).groupBy("car_id").agg(
        F.count(F.lit(1)).alias("readings"), F.max("speed").alias("max_speed"),
        (F.max("distance") - F.min("distance")).alias("distance_covered"),
        F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms"))


CAR_TOP_SPEED_SUMMARY_SQL = _READINGS_SQL + """
SELECT car_id, count(*) AS readings, max(speed) AS max_speed, max(distance) - min(distance) AS distance_covered,
       min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms FROM readings GROUP BY car_id"""


def top_speed_windows(spark: SparkSession, root: str, threshold: float = 50.0, retention_ms: int = 10_000, batches: int = 2) -> DataFrame:
    """Per car, whenever distance advances more than ``threshold`` past the last firing, the fastest reading of the last ``retention_ms``.

    The log lines are read as a stream and the reports written as text lines; each batch
    starts from the anchors and recent readings that the batch before left.
    """
    trigger = DeltaTrigger("car_id", ("path", "line_no"), "distance", "ts_ms", "speed", threshold, retention_ms)

    def step(tables: Tables, batch: DataFrame) -> DataFrame:
        taken = tables.before("lines")
        fresh = tables.hold(untaken(decode_telemetry(batch).rows.drop("event_time"), taken, ["path"], "line_no"))
        tables.save("lines", extended(taken, fresh, ["path"], "line_no"))
        moved = tables.hold(trigger.advance(fresh, tables.before("cars")))
        tables.save("cars", moved.where("fire_ts_ms IS NULL"))
        return moved.where("fire_ts_ms IS NOT NULL")

    line = F.concat_ws(",", *[F.col(c).cast("string") for c in [*READING_COLS, "fire_ts_ms"]])
    job = IncrementalJob(spark, "top-speed", step, lambda rows, path: write_text(rows.select(line.alias("value")), path))
    job.feed(feed_batches({"lines": read_table(spark, root, "car_lines")}, ["path", "line_no"], batches))
    parts = F.split("value", ",", -1)
    return job.lines().select(
        F.get(parts, 0).cast("int").alias("car_id"), F.get(parts, 1).cast("int").alias("speed"),
        F.get(parts, 2).cast("double").alias("distance"), F.get(parts, 3).cast("bigint").alias("ts_ms"),
        F.get(parts, 4).cast("bigint").alias("fire_ts_ms"))


def car_speed_tumbling(spark: SparkSession, root: str, size_ms: int = 10_000) -> DataFrame:
    """Readings, mean speed and top speed per car and tumbling event-time window."""
    start = (F.col("ts_ms") - F.pmod("ts_ms", F.lit(size_ms))).alias("window_start_ms")
    return readings(spark, root).groupBy("car_id", start).agg(
        F.count(F.lit(1)).alias("readings"), (F.sum("speed") / F.count(F.lit(1))).alias("mean_speed"),
        F.max("speed").alias("top_speed"))


CAR_SPEED_TUMBLING_SQL = _READINGS_SQL + """
SELECT car_id, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS window_start_ms, count(*) AS readings,
       sum(speed) / count(*) AS mean_speed, max(speed) AS top_speed
FROM readings GROUP BY ALL"""


def hard_braking_events(spark: SparkSession, root: str, least: int = 50, gap_ms: int = 1000) -> DataFrame:
    """Falls of a car's speed, from reading to reading at most ``gap_ms`` apart, by ``least`` km/h or more in all."""
    found = falls(readings(spark, root), "car_id", ["ts_ms", "path", "line_no"], "ts_ms", "speed", gap_ms)
    braked = F.col("first_value").cast("bigint") - F.col("last_value") >= least
    return found.where(braked).select(
        "car_id", F.col("first_time").alias("start_ms"), F.col("last_time").alias("end_ms"),
        F.col("first_value").alias("start_speed"), F.col("last_value").alias("end_speed"), F.col("rows").alias("readings"))


HARD_BRAKING_EVENTS_SQL = _READINGS_SQL + """,
steps AS (SELECT *, speed < lag(speed) OVER w AND ts_ms - lag(ts_ms) OVER w <= 1000 AS goes_on
          FROM readings WINDOW w AS (PARTITION BY car_id ORDER BY ts_ms, path, line_no)),
runs AS (SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (PARTITION BY car_id ORDER BY ts_ms, path, line_no) AS run FROM steps)
SELECT car_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, max(speed) AS start_speed, min(speed) AS end_speed, count(*) AS readings
FROM runs GROUP BY car_id, run HAVING max(speed)::BIGINT - min(speed) >= 50"""
