-- Per (minute, partition) of the range: all, partial or skip against the partition's checkpoint.
WITH {{manifest}}, {{latest}}, {{replay_range}}, present AS (
  SELECT DISTINCT minute_id, partition_id FROM in_range
)
SELECT p.minute_id, p.partition_id,
       CASE WHEN s.ck_key IS NULL OR s.ck_minute IS NULL OR s.ck_minute < p.minute_id THEN 'all'
            WHEN s.ck_minute > p.minute_id THEN 'skip' ELSE 'partial' END AS status,
       s.checkpoint_key, s.ck_key AS object_key
FROM present p LEFT JOIN saved s USING (partition_id)
