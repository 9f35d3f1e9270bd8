"""Shared DuckDB SQL fragments for the reference statements of the queries."""

ORDERS_CTE = """
order_raw AS (SELECT DISTINCT msg_offset, topic_partition, value FROM order_msgs),
order_parts AS (SELECT msg_offset, topic_partition, string_split(value, ',') AS p FROM order_raw WHERE value IS NOT NULL),
orders_valid AS (
  SELECT msg_offset, topic_partition, TRY_CAST(p[1] AS BIGINT) AS ts_ms, p[2] AS category,
         TRY_CAST(p[3] AS INTEGER) AS subcategory, p[4] AS currency, TRY_CAST(p[5] AS INTEGER) AS price
  FROM order_parts
  WHERE len(p) >= 5 AND regexp_full_match(p[1], '-?[0-9]+') AND regexp_full_match(p[3], '-?[0-9]+')
    AND regexp_full_match(p[5], '-?[0-9]+')
    AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
    AND TRY_CAST(p[5] AS INTEGER) IS NOT NULL)
"""

RATES_CTE = """
rate_raw AS (SELECT DISTINCT msg_offset, topic_partition, value FROM rate_msgs),
rate_parts AS (SELECT msg_offset, topic_partition, string_split(value, ',') AS p FROM rate_raw WHERE value IS NOT NULL),
rates_valid AS (
  SELECT msg_offset, topic_partition, TRY_CAST(p[1] AS BIGINT) AS ts_ms, p[2] AS currency,
         TRY_CAST(p[3] AS INTEGER) AS rate
  FROM rate_parts
  WHERE len(p) >= 3 AND regexp_full_match(p[1], '-?[0-9]+') AND regexp_full_match(p[3], '-?[0-9]+')
    AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL)
"""

# Tokens between runs of non-word characters, with the trailing-empty rule;
# {src} is a relation with path, line_no and a text column named txt.
WORD_TOKENS_CTE = """
tok_lists AS (
  SELECT path, line_no,
         CASE WHEN txt = '' THEN ['']
              WHEN regexp_matches(txt, '^[^A-Za-z0-9_]') AND len(regexp_extract_all(txt, '[A-Za-z0-9_]+')) > 0
                THEN list_concat([''], regexp_extract_all(txt, '[A-Za-z0-9_]+'))
              ELSE regexp_extract_all(txt, '[A-Za-z0-9_]+') END AS toks
  FROM {src}),
tokens AS (
  SELECT path, line_no, CAST(generate_subscripts(toks, 1) AS INTEGER) AS token_pos, unnest(toks) AS token
  FROM tok_lists)
"""

DEVICE_EVENTS_CTE = """
dev_raw AS (SELECT DISTINCT msg_offset, topic_partition, value FROM device_events),
dev_hex AS (SELECT msg_offset, topic_partition, hex(value) AS h FROM dev_raw
            WHERE value IS NOT NULL AND octet_length(value) = 8),
dev_u AS (
  SELECT msg_offset, topic_partition,
         ('0x' || substr(h, 7, 2) || substr(h, 5, 2) || substr(h, 3, 2) || substr(h, 1, 2))::UBIGINT AS addr_u,
         ('0x' || substr(h, 15, 2) || substr(h, 13, 2) || substr(h, 11, 2) || substr(h, 9, 2))::UBIGINT AS ord,
         h
  FROM dev_hex),
dev_valid AS (
  SELECT msg_offset, topic_partition,
         CAST(CASE WHEN addr_u >= 2147483648 THEN addr_u::BIGINT - 4294967296 ELSE addr_u::BIGINT END AS INTEGER) AS address,
         ('0x' || substr(h, 7, 2))::INTEGER || '.' || ('0x' || substr(h, 5, 2))::INTEGER || '.' ||
         ('0x' || substr(h, 3, 2))::INTEGER || '.' || ('0x' || substr(h, 1, 2))::INTEGER AS address_text,
         chr(97 + ord::INTEGER) AS event_type, ord::INTEGER AS ordinal
  FROM dev_u WHERE ord <= 6)
"""
