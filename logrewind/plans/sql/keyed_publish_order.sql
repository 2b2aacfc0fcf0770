-- Per routed (topic, partition): messages, first and last sent, and messages created before the one sent just before.
WITH {{routed}}, ordered AS (
  SELECT *, lag(created_at) OVER (PARTITION BY topic, partition ORDER BY batch_id, batch_pos, msg_id) AS prev_at
  FROM routed
)
SELECT topic, partition, count(*) AS messages,
       arg_min(msg_id, (batch_id, batch_pos, msg_id)) AS first_msg,
       arg_max(msg_id, (batch_id, batch_pos, msg_id)) AS last_msg,
       count(*) FILTER (WHERE created_at < prev_at) AS out_of_time
FROM ordered GROUP BY topic, partition
