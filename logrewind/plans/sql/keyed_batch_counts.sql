-- Per routed (topic, partition): messages, null keys, and the most frequent non-null key with its count.
WITH {{routed}}, per_key AS (
  SELECT topic, partition, key, count(*) AS n FROM routed GROUP BY topic, partition, key
), top AS (
  SELECT topic, partition, key AS top_key, n AS top_key_messages,
         row_number() OVER (PARTITION BY topic, partition ORDER BY n DESC, key) AS r
  FROM per_key WHERE key IS NOT NULL
)
SELECT p.topic, p.partition, sum(p.n) AS messages,
       coalesce(sum(p.n) FILTER (WHERE p.key IS NULL), 0) AS null_keys,
       any_value(t.top_key) AS top_key, any_value(t.top_key_messages) AS top_key_messages
FROM per_key p LEFT JOIN top t ON t.topic = p.topic AND t.partition = p.partition AND t.r = 1
GROUP BY p.topic, p.partition
