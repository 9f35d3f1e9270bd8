"""Decoders for raw message feeds and log lines.

``dedupe=False`` leaves de-duplication to the caller, for streams that drop
copies under a watermark instead of keeping every offset in state.

Each decoder turns a raw topic dump (``msg_offset``, ``topic_partition``,
``broker_ts``, ``value``) into a typed table plus a quarantine table of the
messages that do not decode, with the raw value and a reason.  A redelivered
message repeats an earlier row exactly, so decoded rows are de-duplicated on
``msg_offset`` after projection, which keeps that shuffle narrow; the
de-duplication is an aggregate, so it is combined map-side before the shuffle.

``on_error="fail"`` makes the first bad message fail the job instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.parsing import field, plain_decimal, plain_int

EVENT_TYPES = ["a", "b", "c", "d", "e", "f", "g"]  # event type letters by wire ordinal 0..6


class Decoded(NamedTuple):
    rows: DataFrame
    rejects: DataFrame


def _finish(df: DataFrame, valid: Column, columns: list, reject_cols: list, on_error: str, what: str,
            key: list[str], dedupe: bool = True) -> Decoded:
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    flagged = df.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    if on_error == "fail":
        flagged = flagged.withColumn(
            "_valid",
            F.when(F.col("_valid"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit(f"undecodable {what} message: "), F.col(key[0]).cast("string")))
            ),
        )
    rows = flagged.where(F.col("_valid")).select(*columns)
    rejects = flagged.where(~F.col("_valid")).select(*reject_cols)
    if dedupe:
        rows, rejects = rows.dropDuplicates(key), rejects.dropDuplicates(key)
    return Decoded(rows, rejects)


def decode_orders(msgs: DataFrame, on_error: str = "quarantine", dedupe: bool = True, keep: Sequence[str] = ()) -> Decoded:
    """Order messages ``ts_ms,category,subcategory,currency,price`` to typed rows.

    A message is valid when it has at least five comma-separated fields (extra
    fields are ignored) and fields 1, 3 and 5 are plain integers, 3 and 5 within
    INT.  Category and currency are kept exactly as sent.  ``keep`` names further
    columns of ``msgs`` to pass on.
    """
    parts = F.split(F.col("value"), ",", -1)
    parsed = msgs.select(
        "msg_offset",
        "topic_partition",
        "value",
        plain_int(field(parts, 0), "bigint").alias("ts_ms"),
        field(parts, 1).alias("category"),
        plain_int(field(parts, 2), "int").alias("subcategory"),
        field(parts, 3).alias("currency"),
        plain_int(field(parts, 4), "int").alias("price"),
        *keep,
    )
    valid = (
        F.col("value").isNotNull()
        & F.col("ts_ms").isNotNull()
        & F.col("subcategory").isNotNull()
        & F.col("currency").isNotNull()
        & F.col("price").isNotNull()
    )
    columns = [
        "msg_offset", "topic_partition", "ts_ms", F.timestamp_millis("ts_ms").alias("event_time"),
        "category", "subcategory", "currency", "price", *keep,
    ]
    rejects = ["msg_offset", "topic_partition", "value",
               F.when(F.col("value").isNull(), "null value").otherwise("malformed order").alias("reason")]
    return _finish(parsed, valid, columns, rejects, on_error, "order", ["msg_offset"], dedupe)


def decode_rates(msgs: DataFrame, on_error: str = "quarantine", keep: Sequence[str] = ()) -> Decoded:
    """Rate messages ``ts_ms,currency,rate``; fields 1 and 3 plain integers, 3 within INT.

    ``keep`` names further columns of ``msgs`` to pass on.
    """
    parts = F.split(F.col("value"), ",", -1)
    parsed = msgs.select(
        "msg_offset",
        "topic_partition",
        "value",
        plain_int(field(parts, 0), "bigint").alias("ts_ms"),
        field(parts, 1).alias("currency"),
        plain_int(field(parts, 2), "int").alias("rate"),
        *keep,
    )
    valid = F.col("value").isNotNull() & F.col("ts_ms").isNotNull() & F.col("rate").isNotNull()
    columns = ["msg_offset", "topic_partition", "ts_ms", F.timestamp_millis("ts_ms").alias("event_time"),
               "currency", "rate", *keep]
    rejects = ["msg_offset", "topic_partition", "value",
               F.when(F.col("value").isNull(), "null value").otherwise("malformed rate").alias("reason")]
    return _finish(parsed, valid, columns, rejects, on_error, "rate", ["msg_offset"])


def decode_telemetry(lines: DataFrame, line_col: str = "line", on_error: str = "quarantine",
                     dedupe: bool = True) -> Decoded:
    """Car telemetry log lines ``(car_id,speed,distance,ts_ms)`` to typed readings.

    The line must start with '(' and end with ')'; its inside has at least four
    comma-separated plain numbers.  Rows repeating (path, line_no) count once.
    """
    line = F.col(line_col)
    inside = F.expr(f"substring({line_col}, 2, length({line_col}) - 2)")
    parts = F.split(inside, ",", -1)
    bracketed = line.startswith("(") & line.endswith(")") & (F.length(line) >= 2)
    parsed = lines.select(
        "path",
        "line_no",
        line.alias("raw"),
        bracketed.alias("_bracketed"),
        plain_int(field(parts, 0), "int").alias("car_id"),
        plain_int(field(parts, 1), "int").alias("speed"),
        plain_decimal(field(parts, 2)).alias("distance"),
        plain_int(field(parts, 3), "bigint").alias("ts_ms"),
    )
    valid = (
        F.col("_bracketed")
        & F.col("car_id").isNotNull()
        & F.col("speed").isNotNull()
        & F.col("distance").isNotNull()
        & F.col("ts_ms").isNotNull()
    )
    columns = ["path", "line_no", "car_id", "speed", "distance", "ts_ms",
               F.timestamp_millis("ts_ms").alias("event_time")]
    rejects = ["path", "line_no", F.col("raw").alias("line"), F.lit("malformed reading").alias("reason")]
    return _finish(parsed, valid, columns, rejects, on_error, "telemetry", ["path", "line_no"], dedupe)


def _hex_byte(h: Column, i: int) -> Column:
    return F.substring(h, 2 * i + 1, 2)


def _le_uint32(h: Column, first_byte: int) -> Column:
    """Unsigned little-endian 32-bit integer from four bytes of a hex string."""
    be = F.concat(*[_hex_byte(h, first_byte + k) for k in (3, 2, 1, 0)])
    return F.conv(be, 16, 10).cast("bigint")


def dotted_quad(address: Column) -> Column:
    """A signed 32-bit address as its unsigned value in four dot-joined bytes, most significant first."""
    u = address.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))
    return F.concat_ws(
        ".",
        *[F.shiftrightunsigned(u, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)],
    )


def decode_device_events(msgs: DataFrame, on_error: str = "quarantine") -> Decoded:
    """8-byte binary events: little-endian int32 address, little-endian int32 type ordinal 0..6.

    Messages of another length, with an unknown ordinal or a null value are set aside.
    """
    h = F.hex(F.col("value"))
    parsed = msgs.select(
        "msg_offset",
        "topic_partition",
        "broker_ts",
        "value",
        F.octet_length("value").alias("_len"),
        _le_uint32(h, 0).alias("_addr_u"),
        _le_uint32(h, 4).alias("_ord"),
    )
    valid = (F.col("_len") == 8) & F.col("_ord").between(0, 6)
    address = (
        F.when(F.col("_addr_u") >= F.lit(2**31), F.col("_addr_u") - F.lit(2**32))
        .otherwise(F.col("_addr_u"))
        .cast("int")
    )
    columns = [
        "msg_offset", "topic_partition", "broker_ts", address.alias("address"),
        F.col("_ord").cast("int").alias("ordinal"),
        F.element_at(F.array(*[F.lit(t) for t in EVENT_TYPES]), F.col("_ord").cast("int") + 1).alias("event_type"),
    ]
    reason = (
        F.when(F.col("value").isNull(), "null value")
        .when(F.col("_len") != 8, "wrong length")
        .otherwise("unknown event type")
    )
    rejects = ["msg_offset", "topic_partition", "value", reason.alias("reason")]
    return _finish(parsed, valid, columns, rejects, on_error, "device event", ["msg_offset"])


def encode_device_events(address_col: str = "address", type_col: str = "event_type") -> Column:
    """The 8-byte wire form of (address, event type letter) as a binary column expression."""
    u = F.col(address_col).cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))
    be = F.lpad(F.hex(u), 8, "0")
    le = F.concat(*[F.substring(be, 2 * k + 1, 2) for k in (3, 2, 1, 0)])
    ordinal = F.array_position(F.array(*[F.lit(t) for t in EVENT_TYPES]), F.col(type_col)) - 1
    ordinal_le = F.concat(F.lpad(F.hex(ordinal), 2, "0"), F.lit("000000"))
    return F.unhex(F.concat(le, ordinal_le))


def _variant_field(v: Column, path: str, kind: str) -> Column:
    """A JSON field of the expected kind; null when missing, JSON null or of another type."""
    sub = F.variant_get(v, f"$.{path}", "variant")
    kind_name = F.schema_of_variant(sub)
    if kind == "string":
        return F.when(kind_name == "STRING", F.variant_get(sub, "$", "string"))
    if kind == "bigint":
        return F.when(kind_name.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.variant_get(sub, "$", "bigint"))
    raise ValueError(kind)


def decode_posts(posts: DataFrame, dedupe: bool = True) -> Decoded:
    """Raw JSON posts to the fields the word jobs need.

    Only values that parse as a JSON object give a row; fields come back null
    when missing, JSON null or of another type.  ``has_text`` tells whether the
    object has a ``text`` key at all (a deletion notice has none).
    """
    v = F.try_parse_json(F.col("value"))
    parsed = posts.select("msg_offset", "value", v.alias("_v"))
    is_object = F.col("value").rlike(r"\A\s*\{") & F.col("_v").isNotNull()
    text_node = F.variant_get(F.col("_v"), "$.text", "variant")
    columns = [
        "msg_offset",
        _variant_field(F.col("_v"), "id", "bigint").alias("post_id"),
        _variant_field(F.col("_v"), "text", "string").alias("text"),
        _variant_field(F.col("_v"), "user.lang", "string").alias("user_lang"),
        _variant_field(F.col("_v"), "lang", "string").alias("lang"),
        text_node.isNotNull().alias("has_text"),
    ]
    rejects = ["msg_offset", "value", F.lit("not a JSON object").alias("reason")]
    return _finish(parsed, is_object, columns, rejects, "quarantine", "post", ["msg_offset"], dedupe)
