-- Calendar minutes between each topic's first and last object minute holding no object of that topic.
WITH {{manifest}}, span AS (
  SELECT topic, strptime(CAST(min(minute_id) AS VARCHAR), '%Y%m%d%H%M') AS lo,
         strptime(CAST(max(minute_id) AS VARCHAR), '%Y%m%d%H%M') AS hi
  FROM manifest GROUP BY topic
), minutes AS (
  SELECT topic, CAST(strftime(t, '%Y%m%d%H%M') AS BIGINT) AS minute_id
  FROM span, LATERAL (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS t)
)
SELECT topic, minute_id FROM minutes
EXCEPT
SELECT topic, minute_id FROM manifest
