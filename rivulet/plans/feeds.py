"""Order and rate feed jobs: ingestion, filters, lookups and the windowed order-rate join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import joins as J
from rivulet.operators.relational import between_symmetric
from rivulet.operators.windows import trailing_totals
from rivulet.plans._shared import materialized
from rivulet.plans._sql import ORDERS_CTE, RATES_CTE
from rivulet.session import work_dir
from rivulet.sources.feeds import decode_orders, decode_rates
from rivulet.sources.files import create_csv_table, write_text
from rivulet.sources.tables import read_table, table_exists
from rivulet.streaming import ledger
from rivulet.streaming.arrival import arrival_join_step, waiting_facts
from rivulet.streaming.counts import count_windows_step
from rivulet.streaming.incremental import IncrementalJob, Tables, feed_batches
from rivulet.streaming.window_join import PAIRS, window_join_step

ORDER_COLS = ["msg_offset", "ts_ms", "category", "subcategory", "currency", "price"]
WINDOW_MS = 10_000
RATE_DELAY_MS = 999        # rates tolerate one more second of disorder, less the tick
ORDER_DELAY_MS = 0


def orders(spark: SparkSession, root: str) -> DataFrame:
    """Valid, de-duplicated orders, decoded once per application."""
    return materialized(spark, root, "order_msgs", lambda: decode_orders(read_table(spark, root, "order_msgs")).rows)


def rates(spark: SparkSession, root: str) -> DataFrame:
    """Valid, de-duplicated rates, decoded once per application."""
    return materialized(spark, root, "rate_msgs", lambda: decode_rates(read_table(spark, root, "rate_msgs")).rows)


def append_decoded(rows: DataFrame, rejects: DataFrame, table: str, quarantine: str) -> None:
    """Append typed rows to a table folder and bad messages to a quarantine folder."""
    rows.write.mode("append").parquet(table)
    rejects.write.mode("append").parquet(quarantine)


def ingest_order_feed(spark: SparkSession, root: str) -> DataFrame:
    """Typed orders appended to an order table; bad messages go to a quarantine table."""
    decoded = decode_orders(read_table(spark, root, "order_msgs"))
    table, quarantine = work_dir(spark, "orders"), work_dir(spark, "orders-quarantine")
    append_decoded(decoded.rows, decoded.rejects, table, quarantine)
    return spark.read.parquet(table)


INGEST_ORDER_FEED_SQL = "WITH " + ORDERS_CTE + """
SELECT msg_offset, topic_partition, ts_ms, make_timestamptz(ts_ms * 1000) AS event_time, category, subcategory,
       currency, price FROM orders_valid"""


def ingest_rate_feed(spark: SparkSession, root: str) -> DataFrame:
    """Typed rates appended to a rate table; bad messages go to a quarantine table."""
    decoded = decode_rates(read_table(spark, root, "rate_msgs"))
    table, quarantine = work_dir(spark, "rates"), work_dir(spark, "rates-quarantine")
    append_decoded(decoded.rows, decoded.rejects, table, quarantine)
    return spark.read.parquet(table).select("msg_offset", "ts_ms", "event_time", "currency", "rate")


INGEST_RATE_FEED_SQL = "WITH " + RATES_CTE + """
SELECT msg_offset, ts_ms, make_timestamptz(ts_ms * 1000) AS event_time, currency, rate FROM rates_valid"""


OFFSET_BLOCK = 1 << 20  # messages per partition folder of a raw table


def merge_new_messages(spark: SparkSession, table: str, batch: DataFrame, key: str = "msg_offset") -> None:
    """Append the messages of ``batch`` whose key the table does not hold yet (idempotent).

    The table is partitioned by blocks of ``OFFSET_BLOCK`` offsets, so a merge
    reads only the blocks its batch touches (partition pruning) instead of every
    key ever stored.
    """
    block = (F.col(key) / OFFSET_BLOCK).cast("bigint")
    fresh = batch.dropDuplicates([key]).withColumn("offset_block", block)
    bounds = fresh.agg(F.min("offset_block").alias("lo"), F.max("offset_block").alias("hi")).first()
    if bounds["lo"] is None:
        return
    if table_exists(spark, table):
        existing = spark.read.schema(fresh.schema).parquet(table) \
            .where(F.col("offset_block").between(bounds["lo"], bounds["hi"])).select(key)
        fresh = fresh.join(existing, key, "left_anti")
    fresh.write.mode("append").partitionBy("offset_block").parquet(table)


def dedupe_order_feed(spark: SparkSession, root: str) -> DataFrame:
    """One copy of each order message, merged twice into a raw table to show idempotence."""
    raw = read_table(spark, root, "order_msgs")
    table = work_dir(spark, "order-raw")
    merge_new_messages(spark, table, raw)
    merge_new_messages(spark, table, raw)
    return spark.read.parquet(table).select("msg_offset", "topic_partition", "broker_ts", "value")


DEDUPE_ORDER_FEED_SQL = "SELECT DISTINCT msg_offset, topic_partition, broker_ts, value FROM order_msgs"


def between_symmetric_filter(spark: SparkSession, root: str, low: int = 11, high: int = 15) -> DataFrame:
    """Orders priced between two bounds given in either order, both included."""
    o = orders(spark, root)
    return o.where(between_symmetric(F.col("price"), F.lit(high), F.lit(low))).select(*ORDER_COLS)


BETWEEN_SYMMETRIC_FILTER_SQL = "WITH " + ORDERS_CTE + """
SELECT msg_offset, ts_ms, category, subcategory, currency, price FROM orders_valid
WHERE price BETWEEN 11 AND 15"""


def like_filter_union(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose category starts with 'b', unioned (duplicates kept) with partition-0 orders."""
    o = orders(spark, root)
    cols = ["msg_offset", "category", "subcategory"]
    a = o.where(F.col("category").like("b%")).select("msg_offset", F.lit("a").alias("branch"), *cols[1:])
    b = o.where(F.col("topic_partition") == 0).select("msg_offset", F.lit("b").alias("branch"), *cols[1:])
    return a.unionByName(b)


LIKE_FILTER_UNION_SQL = "WITH " + ORDERS_CTE + """
SELECT msg_offset, 'a' AS branch, category, subcategory FROM orders_valid WHERE category LIKE 'b%'
UNION ALL
SELECT msg_offset, 'b' AS branch, category, subcategory FROM orders_valid WHERE topic_partition = 0"""


ORDER_FILTER_UNION_STATEMENT = """
SELECT msg_offset, 'a' AS branch, ts_ms, category, subcategory, currency, price FROM {view} WHERE subcategory > 2
UNION ALL
SELECT msg_offset, 'b' AS branch, ts_ms, category, subcategory, currency, price FROM {view} WHERE price < 2
"""


def order_filter_union(spark: SparkSession, root: str, batches: int = 2) -> DataFrame:
    """The union query as streaming SQL: the order stream is a named view, and new result rows are appended.

    Copies of a message that the broker delivers again are left out by its offset.
    """

    def query(stream: DataFrame) -> DataFrame:
        decode_orders(stream, dedupe=False).rows.createOrReplaceTempView("order_stream")
        return spark.sql(ORDER_FILTER_UNION_STATEMENT.format(view="order_stream"))

    def step(tables: Tables, batch: DataFrame) -> DataFrame:
        taken = tables.before("taken")
        tables.save("taken", ledger.extended(taken, batch))
        return ledger.untaken(batch, taken).distinct()

    job = IncrementalJob(spark, "order-union", step)
    job.feed(feed_batches({"orders": _topics(spark, root)["orders"]}, ["msg_offset"], batches), query)
    return job.output("msg_offset bigint, branch string, ts_ms bigint, category string, subcategory int, currency string, price int")


ORDER_FILTER_UNION_SQL = "WITH " + ORDERS_CTE + ORDER_FILTER_UNION_STATEMENT.format(view="orders_valid")


def insert_into_csv_table(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose category contains 'ee', inserted with SQL into a declared CSV table."""
    orders(spark, root).createOrReplaceTempView("orders_view")
    name = create_csv_table(spark, "orders_ee_csv", "category STRING, subcategory INT", work_dir(spark, "csv-table"))
    spark.sql(f"INSERT INTO {name} SELECT category, subcategory FROM orders_view WHERE category LIKE '%ee%'")
    return spark.table(name)


INSERT_INTO_CSV_TABLE_SQL = "WITH " + ORDERS_CTE + """
SELECT category, subcategory FROM orders_valid WHERE category LIKE '%ee%'"""


def orders_with_rate_semi_join(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose currency appears among the rate feed's currencies, as an IN subquery."""
    orders(spark, root).createOrReplaceTempView("orders_view")
    rates(spark, root).createOrReplaceTempView("rates_view")
    return spark.sql("SELECT msg_offset, currency, price FROM orders_view "
                     "WHERE currency IN (SELECT DISTINCT currency FROM rates_view)")


ORDERS_WITH_RATE_SEMI_JOIN_SQL = "WITH " + ORDERS_CTE + "," + RATES_CTE + """
SELECT msg_offset, currency, price FROM orders_valid WHERE currency IN (SELECT currency FROM rates_valid)"""


def render_rate_messages(spark: SparkSession, root: str) -> DataFrame:
    """Typed rates rendered back as 'ts,currency,rate' text messages and written to a message folder."""
    r = rates(spark, root)
    msgs = r.select("msg_offset", F.concat_ws(",", F.col("ts_ms").cast("string"), "currency",
                                              F.col("rate").cast("string")).alias("message"))
    folder = work_dir(spark, "rate-topic")
    msgs.select(F.col("msg_offset").alias("key"), F.col("message").alias("value")).write.mode("append").parquet(folder)
    return spark.read.parquet(folder).select(F.col("key").alias("msg_offset"), F.col("value").alias("message"))


RENDER_RATE_MESSAGES_SQL = "WITH " + RATES_CTE + """
SELECT msg_offset, CAST(ts_ms AS VARCHAR) || ',' || currency || ',' || CAST(rate AS VARCHAR) AS message FROM rates_valid"""


def order_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per category (exact counts)."""
    o = orders(spark, root)
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], 10_000)
    return o.groupBy("category").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "category", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def temporal_rate_snapshot(spark: SparkSession, root: str, as_of_ms: int = 1777939200000) -> DataFrame:
    """The rate version of each currency current at ``as_of_ms``."""
    r = rates(spark, root)
    snap = J.latest_versions(r, ["currency"], ["ts_ms", "msg_offset"], ["currency", "rate", "ts_ms", "msg_offset"],
                             as_of=F.lit(as_of_ms), time_col="ts_ms")
    return snap.select("currency", "rate", F.col("ts_ms").alias("rate_ts_ms"), "msg_offset")


TEMPORAL_RATE_SNAPSHOT_SQL = "WITH " + RATES_CTE + """
SELECT currency, arg_max(rate, (ts_ms, msg_offset)) AS rate, max(ts_ms) AS rate_ts_ms,
       arg_max(msg_offset, (ts_ms, msg_offset)) AS msg_offset
FROM rates_valid WHERE ts_ms <= 1777939200000 GROUP BY currency"""


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert step of the latest-rate table: a version replaces another only if it is newer."""
    cols = ["currency", "rate", "rate_ts_ms", "msg_offset"]
    incoming = batch.select("currency", "rate", F.col("ts_ms").alias("rate_ts_ms"), "msg_offset")
    both = incoming if current is None else current.select(*cols).unionByName(incoming)
    return J.latest_versions(both, ["currency"], ["rate_ts_ms", "msg_offset"], cols)


def latest_rate_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The latest rate per currency, kept by upserting batches of the rate feed into a table."""
    from rivulet.streaming.upsert import upsert_stream_to_table
    return upsert_stream_to_table(spark, rates(spark, root), merge_latest, "latest-rates", batch_col="msg_offset",
                                  keys=["currency"], batches=2)


LATEST_RATE_UPSERT_SQL = "WITH " + RATES_CTE + """
SELECT currency, arg_max(rate, (ts_ms, msg_offset)) AS rate, max(ts_ms) AS rate_ts_ms,
       arg_max(msg_offset, (ts_ms, msg_offset)) AS msg_offset
FROM rates_valid GROUP BY currency"""


def _priced_orders(spark: SparkSession, root: str) -> DataFrame:
    o = orders(spark, root)
    r = rates(spark, root).select("currency", "ts_ms", "msg_offset", "rate")
    j = J.asof_join(o, r, ["currency"], "ts_ms", "ts_ms", ["rate"], ["msg_offset"])
    return j


def asof_rate_join(spark: SparkSession, root: str) -> DataFrame:
    """Each order priced with the latest rate of its currency at or before its time."""
    j = _priced_orders(spark, root)
    return j.select(F.col("msg_offset").alias("order_offset"), F.col("ts_ms").alias("order_ts_ms"), "currency",
                    "price", F.col("v_msg_offset").alias("rate_offset"), F.col("v_ts_ms").alias("rate_ts_ms"),
                    F.col("v_rate").alias("rate"),
                    (F.col("price").cast("bigint") * F.col("v_rate")).alias("amount"))


ASOF_RATE_JOIN_SQL = "WITH " + ORDERS_CTE + "," + RATES_CTE + """,
pairs AS (
  SELECT o.msg_offset AS order_offset, o.ts_ms AS order_ts_ms, o.currency, o.price,
         r.msg_offset AS rate_offset, r.ts_ms AS rate_ts_ms, r.rate,
         row_number() OVER (PARTITION BY o.msg_offset ORDER BY r.ts_ms DESC, r.msg_offset DESC) AS rn
  FROM orders_valid o JOIN rates_valid r ON r.currency = o.currency AND r.ts_ms <= o.ts_ms)
SELECT order_offset, order_ts_ms, currency, price, rate_offset, rate_ts_ms, rate,
       CAST(price AS BIGINT) * rate AS amount
FROM pairs WHERE rn = 1"""


def order_amount_hourly_asof(spark: SparkSession, root: str) -> DataFrame:
    """Hourly order value per currency, each order priced at the rate current at its time."""
    j = _priced_orders(spark, root)
    hour = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(3_600_000))
    return j.groupBy("currency", hour.alias("hour_start_ms")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("price").cast("bigint") * F.col("v_rate")).alias("amount"))


ORDER_AMOUNT_HOURLY_ASOF_SQL = "WITH " + ORDERS_CTE + "," + RATES_CTE + """,
pairs AS (
  SELECT o.msg_offset, o.ts_ms, o.currency, o.price, r.rate,
         row_number() OVER (PARTITION BY o.msg_offset ORDER BY r.ts_ms DESC, r.msg_offset DESC) AS rn
  FROM orders_valid o JOIN rates_valid r ON r.currency = o.currency AND r.ts_ms <= o.ts_ms)
SELECT currency, ts_ms - (ts_ms % 3600000) AS hour_start_ms, count(*) AS orders,
       CAST(sum(CAST(price AS BIGINT) * rate) AS BIGINT) AS amount
FROM pairs WHERE rn = 1 GROUP BY currency, hour_start_ms"""


def _timely(spark: SparkSession, root: str):
    o = J.flag_late(orders(spark, root), "msg_offset", "ts_ms", WINDOW_MS, ORDER_DELAY_MS)
    r = J.flag_late(rates(spark, root), "msg_offset", "ts_ms", WINDOW_MS, RATE_DELAY_MS)
    return o, r


def _topics(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {"orders": read_table(spark, root, "order_msgs"), "rates": read_table(spark, root, "rate_msgs")}


def order_rate_window_join(spark: SparkSession, root: str, batches: int = 2) -> DataFrame:
    """Every timely order paired with every timely rate of its currency in the same 10 s window.

    Both topics are read as streams, and the job stops after each batch and resumes.
    """
    job = IncrementalJob(spark, "order-rate-pairs", window_join_step(WINDOW_MS, ORDER_DELAY_MS, RATE_DELAY_MS))
    job.feed(feed_batches(_topics(spark, root), ["msg_offset"], batches))
    return job.output(PAIRS)


_TIMELY_CTE = """,
o_seen AS (SELECT *, ts_ms - (ts_ms % 10000) AS ws,
                  max(ts_ms) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
           FROM orders_valid),
r_seen AS (SELECT *, ts_ms - (ts_ms % 10000) AS ws,
                  max(ts_ms) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
           FROM rates_valid),
o_ok AS (SELECT * FROM o_seen WHERE seen IS NULL OR seen < ws + 10000),
r_ok AS (SELECT * FROM r_seen WHERE seen IS NULL OR seen < ws + 10999)
"""

ORDER_RATE_WINDOW_JOIN_SQL = "WITH " + ORDERS_CTE + "," + RATES_CTE + _TIMELY_CTE + """
SELECT o.msg_offset AS order_offset, r.msg_offset AS rate_offset, o.ts_ms AS order_ts_ms, o.category,
       o.subcategory, o.currency, o.price, r.ts_ms AS rate_ts_ms, r.currency AS rate_currency, r.rate,
       o.ws AS window_start_ms, CAST(o.price AS BIGINT) * r.rate AS amount
FROM o_ok o JOIN r_ok r ON o.currency = r.currency AND o.ws = r.ws"""


def category_window_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Pairs and revenue per category and 10 s window of the order-rate window join.

    The pairs are never built: per (currency, window) the rate side is reduced
    to (rates, sum of rates) and the order side, per category, to
    (orders, sum of prices); pairs = orders * rates and revenue =
    sum(prices) * sum(rates).
    """
    o, r = _timely(spark, root)
    o_agg = o.where(~F.col("late")).groupBy("category", "currency", "window_start").agg(
        F.count(F.lit(1)).alias("n_o"), F.sum(F.col("price").cast("bigint")).alias("s_price"))
    r_agg = r.where(~F.col("late")).groupBy("currency", "window_start").agg(
        F.count(F.lit(1)).alias("n_r"), F.sum(F.col("rate").cast("bigint")).alias("s_rate"))
    j = o_agg.join(r_agg, ["currency", "window_start"], "inner")
    return j.groupBy("category", F.col("window_start").alias("window_start_ms")).agg(
        F.sum(F.col("n_o") * F.col("n_r")).alias("pairs"), F.sum(F.col("s_price") * F.col("s_rate")).alias("amount"))


CATEGORY_WINDOW_REVENUE_SQL = "WITH " + ORDERS_CTE + "," + RATES_CTE + _TIMELY_CTE + """
SELECT o.category, o.ws AS window_start_ms, count(*) AS pairs, CAST(sum(CAST(o.price AS BIGINT) * r.rate) AS BIGINT) AS amount
FROM o_ok o JOIN r_ok r ON o.currency = r.currency AND o.ws = r.ws
GROUP BY o.category, o.ws"""


def late_order_rows(spark: SparkSession, root: str) -> DataFrame:
    """The order and rate messages that the window join drops as late."""
    o, r = _timely(spark, root)
    cols = ["msg_offset", "ts_ms", F.col("window_start").alias("window_start_ms"),
            F.col("max_seen").alias("max_seen_ts_ms")]
    return o.where(F.col("late")).select(F.lit("order").alias("feed"), *cols).unionByName(
        r.where(F.col("late")).select(F.lit("rate").alias("feed"), *cols))


LATE_ORDER_ROWS_SQL = "WITH " + ORDERS_CTE + "," + RATES_CTE + _TIMELY_CTE + """
SELECT 'order' AS feed, msg_offset, ts_ms, ws AS window_start_ms, seen AS max_seen_ts_ms FROM o_seen WHERE seen >= ws + 10000
UNION ALL
SELECT 'rate' AS feed, msg_offset, ts_ms, ws AS window_start_ms, seen AS max_seen_ts_ms FROM r_seen WHERE seen >= ws + 10999"""


def price_orders_on_arrival(spark: SparkSession, root: str, batches: int = 2) -> DataFrame:
    """Each order priced with the rate of its currency that was in force when the order arrived."""
    topics = _topics(spark, root)
    step = arrival_join_step(
        lambda messages: decode_orders(messages, keep=["broker_ts"]).rows.select("msg_offset", "broker_ts", "currency", "price"),
        lambda messages: decode_rates(messages, keep=["broker_ts"]).rows.select("msg_offset", "broker_ts", "currency", "rate"),
        "currency", "broker_ts", "rate")
    job = IncrementalJob(spark, "arrival-prices", step)
    job.feed(feed_batches({"facts": topics["orders"], "versions": topics["rates"]}, ["broker_ts", "msg_offset"], batches))
    job.finish(lambda tables: waiting_facts(tables, "currency", "broker_ts", "rate"))
    priced = job.output("msg_offset bigint, currency string, price int, v_msg_offset bigint, v_rate int")
    return priced.select(F.col("msg_offset").alias("order_offset"), "currency", "price", F.col("v_msg_offset").alias("rate_offset"),
                         F.col("v_rate").alias("rate"), (F.col("price").cast("bigint") * F.col("v_rate")).alias("amount"))


PRICE_ORDERS_ON_ARRIVAL_SQL = "WITH " + ORDERS_CTE + "," + RATES_CTE + """,
o AS (SELECT v.*, m.broker_ts FROM orders_valid v JOIN (SELECT DISTINCT msg_offset, broker_ts FROM order_msgs) m USING (msg_offset)),
r AS (SELECT v.*, m.broker_ts FROM rates_valid v JOIN (SELECT DISTINCT msg_offset, broker_ts FROM rate_msgs) m USING (msg_offset)),
best AS (SELECT o.msg_offset, arg_max({'offset': r.msg_offset, 'rate': r.rate}, (r.broker_ts, r.msg_offset)) AS found
         FROM o JOIN r ON r.currency = o.currency AND r.broker_ts <= o.broker_ts GROUP BY o.msg_offset)
SELECT o.msg_offset AS order_offset, o.currency, o.price, found['offset'] AS rate_offset, found['rate'] AS rate,
       CAST(o.price AS BIGINT) * found['rate'] AS amount
FROM o LEFT JOIN best USING (msg_offset)"""


def recent_order_value(spark: SparkSession, root: str, size: int = 10, slide: int = 5, batches: int = 2) -> DataFrame:
    """Per category, after every fifth order, the total price of its last ten orders; written as text lines by a stream job."""
    fields = "category string, window_no bigint, last_offset bigint, price_sum bigint"
    decode = lambda messages: decode_orders(messages).rows.select("category", "msg_offset", "price")
    line = F.to_json(F.struct("category", "window_no", F.col("msg_offset").alias("last_offset"), F.col("window_sum").alias("price_sum")))
    step = count_windows_step(decode, "category", ["msg_offset"], "price", size, slide, "msg_offset")
    job = IncrementalJob(spark, "recent-orders", step, lambda rows, path: write_text(rows.select(line.alias("value")), path))
    job.feed(feed_batches({"orders": _topics(spark, root)["orders"]}, ["msg_offset"], batches))
    return job.lines().select(F.from_json("value", fields).alias("row")).select("row.*")


RECENT_ORDER_VALUE_SQL = "WITH " + ORDERS_CTE + """,
placed AS (SELECT category, msg_offset, row_number() OVER w AS k,
                  sum(price) OVER (PARTITION BY category ORDER BY msg_offset ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS total
           FROM orders_valid WINDOW w AS (PARTITION BY category ORDER BY msg_offset))
SELECT category, k // 5 AS window_no, msg_offset AS last_offset, total::BIGINT AS price_sum FROM placed WHERE k % 5 = 0"""


def rate_validity_periods(spark: SparkSession, root: str) -> DataFrame:
    """The rate feed as a history table: one row per period in which a currency's rate held."""
    return J.validity_periods(rates(spark, root), "currency", "ts_ms", ["msg_offset"], "rate").select(
        "currency", F.col("valid_from").alias("valid_from_ms"), F.col("valid_to").alias("valid_to_ms"), "rate", "versions")


RATE_VALIDITY_PERIODS_SQL = "WITH " + RATES_CTE + """,
versions AS (SELECT currency, ts_ms, arg_max(rate, msg_offset) AS rate FROM rates_valid GROUP BY currency, ts_ms),
marked AS (SELECT *, coalesce(rate <> lag(rate) OVER w, true) AS fresh FROM versions WINDOW w AS (PARTITION BY currency ORDER BY ts_ms)),
named AS (SELECT *, max(CASE WHEN fresh THEN ts_ms END) OVER (PARTITION BY currency ORDER BY ts_ms) AS valid_from_ms FROM marked),
periods AS (SELECT currency, valid_from_ms, any_value(rate) AS rate, count(*) AS versions FROM named GROUP BY currency, valid_from_ms)
SELECT currency, valid_from_ms, lead(valid_from_ms) OVER (PARTITION BY currency ORDER BY valid_from_ms) AS valid_to_ms, rate, versions
FROM periods"""


def order_price_spikes(spark: SparkSession, root: str, span_ms: int = 86_400_000, least: int = 30, deviations: int = 3) -> DataFrame:
    """Orders priced over the mean of their category's orders in the ``span_ms`` before by more than so many standard deviations.

    There must be ``least`` such orders.  The comparison is made in whole numbers, which
    hold the squares of up to a billion recent orders whatever their prices.
    """
    placed = orders(spark, root)
    price = F.col("price").cast("decimal(10,0)")
    recent = trailing_totals(placed, ["category"], "ts_ms", span_ms, {"n": F.lit(1).cast("decimal(10,0)"), "total": price, "squares": price * price})
    above = F.col("n") * price - F.col("total")
    spread = F.col("n") * F.col("squares") - F.col("total") * F.col("total")
    found = placed.join(recent.where(F.col("n") >= least), ["category", "ts_ms"]).where((above > 0) & (above * above > deviations**2 * spread))
    n = F.col("n").cast("double")
    return found.select(
        F.col("msg_offset").alias("order_offset"), F.col("ts_ms").alias("order_ts_ms"), "category", "price", F.col("n").cast("bigint").alias("recent_orders"),
        (F.col("total").cast("double") / n).alias("recent_mean"), (F.sqrt(spread.cast("double")) / n).alias("recent_stddev"))


ORDER_PRICE_SPIKES_SQL = "WITH " + ORDERS_CTE + """,
recent AS (SELECT *, count(*) OVER w AS n, (sum(price) OVER w)::HUGEINT AS s, (sum(price::HUGEINT * price) OVER w)::HUGEINT AS q
           FROM orders_valid WINDOW w AS (PARTITION BY category ORDER BY ts_ms RANGE BETWEEN 86400000 PRECEDING AND 1 PRECEDING))
SELECT msg_offset AS order_offset, ts_ms AS order_ts_ms, category, price, n AS recent_orders, s / n AS recent_mean, sqrt(n * q - s * s) / n AS recent_stddev
FROM recent WHERE n >= 30 AND n * price > s AND (n * price - s) * (n * price - s) > 9 * (n * q - s * s)"""
