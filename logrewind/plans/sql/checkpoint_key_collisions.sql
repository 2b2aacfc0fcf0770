-- Valid requests whose checkpoint stem equals that of a request of another source or target.
WITH {{requests}}, stems AS (
  SELECT request_id, source_topic, target_topic, prefix || range_start || '_' || range_end || '_' AS stem
  FROM requests WHERE valid
)
SELECT a.request_id, a.stem, count(*) AS collisions, min(b.request_id) AS first_collision
FROM stems a JOIN stems b
  ON a.stem = b.stem AND (a.source_topic <> b.source_topic OR a.target_topic <> b.target_topic)
GROUP BY a.request_id, a.stem
