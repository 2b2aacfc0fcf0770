-- Keyed messages routed over their target topic's partitions, numbered in (batch_id, batch_pos) order per partition.
WITH t AS (
  SELECT k.*, l.partitions AS n, regexp_replace(k.key, '_+$', '') AS trimmed
  FROM keyed_messages k LEFT JOIN topic_layout l ON l.topic = k.target_topic
), s AS (
  SELECT *, CASE WHEN strpos(trimmed, '_') > 0 THEN regexp_extract(trimmed, '_([^_]*)$', 1) END AS suffix FROM t
), r AS (
  SELECT msg_id, target_topic AS topic, batch_id, batch_pos, key, value,
         CAST(((coalesce(CASE WHEN regexp_matches(suffix, '^[+-]?[0-9]+$') THEN TRY_CAST(suffix AS INTEGER) END, 0) % n) + n) % n AS INTEGER) AS partition
  FROM s
)
SELECT msg_id, topic, partition,
       row_number() OVER (PARTITION BY topic, partition ORDER BY batch_id, batch_pos, msg_id) - 1 AS seq,
       key, value
FROM r
