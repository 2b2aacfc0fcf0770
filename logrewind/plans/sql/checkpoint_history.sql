-- Upsert-log audit per checkpoint key.
SELECT checkpoint_key,
       count(*) AS rows,
       count(DISTINCT version) AS writes,
       count(*) - count(DISTINCT version) AS repeated_rows,
       min(written_at) AS first_written,
       max(written_at) AS last_written,
       count(DISTINCT CASE WHEN object_key IS NULL OR object_key = '' THEN version END) AS null_values
FROM replay_checkpoints
GROUP BY checkpoint_key
