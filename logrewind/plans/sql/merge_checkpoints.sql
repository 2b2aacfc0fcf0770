-- Stored checkpoints with the replay's commit upserted; changed marks the keys it wrote.
WITH {{manifest}}, {{latest}}, {{replay_range}}, committed AS (
  SELECT 'edge-events>edge-replay_202510312350_202511010009_' || CAST(partition_id AS VARCHAR) AS checkpoint_key,
         arg_max(object_key, (minute_id, batch_offset, object_key)) AS object_key
  FROM pending GROUP BY partition_id
)
SELECT coalesce(c.checkpoint_key, l.checkpoint_key) AS checkpoint_key,
       CASE WHEN c.checkpoint_key IS NOT NULL THEN c.object_key ELSE l.object_key END AS object_key,
       c.checkpoint_key IS NOT NULL AS changed
FROM latest l FULL OUTER JOIN committed c ON l.checkpoint_key = c.checkpoint_key
