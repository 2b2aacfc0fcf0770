-- Requests repeating an earlier identical request of the same submitter less than 10 minutes before; first_id starts the chain.
WITH w AS (
  SELECT request_id, submitted_at,
         lag(submitted_at) OVER g IS NULL
           OR submitted_at - lag(submitted_at) OVER g >= INTERVAL 10 MINUTE AS starts
  FROM replay_requests
  WINDOW g AS (PARTITION BY source_topic, target_topic, range_start, range_end, key_prefix, submitted_by
               ORDER BY submitted_at, request_id)
), c AS (
  SELECT w.*, last_value(CASE WHEN starts THEN w.request_id END IGNORE NULLS)
         OVER (PARTITION BY r.source_topic, r.target_topic, r.range_start, r.range_end, r.key_prefix, r.submitted_by
               ORDER BY w.submitted_at, w.request_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_id
  FROM w JOIN replay_requests r USING (request_id)
)
SELECT request_id, first_id, submitted_at FROM c WHERE NOT starts
