-- Keyed messages whose key cannot be routed by its suffix, with the first reason that applies.
WITH t AS (
  SELECT msg_id, key, regexp_replace(key, '_+$', '') AS trimmed FROM keyed_messages
), s AS (
  SELECT msg_id, key,
         CASE WHEN strpos(trimmed, '_') > 0 THEN regexp_extract(trimmed, '_([^_]*)$', 1) END AS suffix
  FROM t
)
SELECT msg_id, key,
       CASE WHEN key IS NULL THEN 'null_key'
            WHEN suffix IS NULL THEN 'no_suffix'
            ELSE 'bad_number' END AS reason
FROM s
WHERE key IS NULL OR suffix IS NULL
   OR NOT regexp_matches(suffix, '^[+-]?[0-9]+$') OR TRY_CAST(suffix AS INTEGER) IS NULL
