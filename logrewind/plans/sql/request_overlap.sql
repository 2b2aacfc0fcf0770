-- Valid requests whose range overlaps a different range of the same source and target.
WITH {{requests}}, ok AS (
  SELECT * FROM requests WHERE valid AND s <= e
)
SELECT a.request_id, count(*) AS overlaps, min(b.request_id) AS first_overlap,
       sum(date_diff('minute', greatest(a.s, b.s), least(a.e, b.e)) + 1) AS shared_minutes
FROM ok a JOIN ok b
  ON a.source_topic = b.source_topic AND a.target_topic = b.target_topic AND a.request_id <> b.request_id
 AND a.s <= b.e AND b.s <= a.e
 AND NOT (a.start_minute = b.start_minute AND a.end_minute = b.end_minute)
GROUP BY a.request_id
