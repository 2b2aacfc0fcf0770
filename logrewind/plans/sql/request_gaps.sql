-- Minutes of each valid, non-reversed request's range with no archived object of its source topic.
WITH {{manifest}}, {{requests}}, minutes AS (
  SELECT request_id, source_topic AS topic, CAST(strftime(t, '%Y%m%d%H%M') AS BIGINT) AS minute_id
  FROM requests, LATERAL (SELECT unnest(generate_series(s, e, INTERVAL 1 MINUTE)) AS t)
  WHERE valid AND s <= e
)
SELECT request_id, minute_id FROM minutes mi
WHERE NOT EXISTS (SELECT 1 FROM manifest m WHERE m.topic = mi.topic AND m.minute_id = mi.minute_id)
