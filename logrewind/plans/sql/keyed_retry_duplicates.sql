-- Messages repeating the previous message of their batch (topic, key, value; nulls equal), with the run's first message.
WITH w AS (
  SELECT msg_id, batch_id, batch_pos,
         lag(msg_id) OVER b IS NOT NULL
           AND target_topic IS NOT DISTINCT FROM lag(target_topic) OVER b
           AND key IS NOT DISTINCT FROM lag(key) OVER b
           AND value IS NOT DISTINCT FROM lag(value) OVER b AS retry
  FROM keyed_messages
  WINDOW b AS (PARTITION BY batch_id ORDER BY batch_pos, msg_id)
), r AS (
  SELECT *, last_value(CASE WHEN NOT retry THEN msg_id END IGNORE NULLS)
              OVER (PARTITION BY batch_id ORDER BY batch_pos, msg_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS original_id
  FROM w
)
SELECT msg_id, original_id, batch_id FROM r WHERE retry
