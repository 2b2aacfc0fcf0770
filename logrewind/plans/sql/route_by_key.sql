-- Key-suffix routing over 7 partitions: last '_' token (trailing empty tokens dropped) as a signed 32-bit integer, else 0.
WITH t AS (
  SELECT msg_id, key, regexp_replace(key, '_+$', '') AS trimmed FROM keyed_messages
), s AS (
  SELECT msg_id, key,
         CASE WHEN strpos(trimmed, '_') > 0 THEN regexp_extract(trimmed, '_([^_]*)$', 1) END AS suffix
  FROM t
)
SELECT msg_id, key,
       CAST(coalesce(CASE WHEN regexp_matches(suffix, '^[+-]?[0-9]+$') THEN TRY_CAST(suffix AS INTEGER) END, 0) % 7 + 7 AS INTEGER) % 7 AS partition
FROM s
