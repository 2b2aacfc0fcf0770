-- Per parsed checkpoint: objects of its topic, partition and range at or before its position, and after it.
WITH {{manifest}}, {{latest}}, {{parsed_checkpoints}}
SELECT c.checkpoint_key, c.topic, c.range_start, c.range_end, c.partition_id,
       count(m.object_key) FILTER (WHERE (m.minute_id, m.batch_offset, m.object_key) <= (c.ck_minute, c.ck_offset, c.object_key)) AS done,
       count(m.object_key) FILTER (WHERE (m.minute_id, m.batch_offset, m.object_key) > (c.ck_minute, c.ck_offset, c.object_key)) AS remaining
FROM checkpoints c
LEFT JOIN manifest m
  ON m.topic = c.topic AND m.partition_id = c.partition_id AND m.minute_id BETWEEN c.range_start AND c.range_end
GROUP BY c.checkpoint_key, c.topic, c.range_start, c.range_end, c.partition_id
