-- Objects at or before a checkpoint's position that were uploaded after the checkpoint was written.
WITH {{manifest}}, {{latest}}, {{parsed_checkpoints}}
SELECT c.checkpoint_key, m.object_key, m.modified_at, c.written_at
FROM checkpoints c
JOIN manifest m
  ON m.topic = c.topic AND m.partition_id = c.partition_id AND m.minute_id BETWEEN c.range_start AND c.range_end
WHERE (m.minute_id, m.batch_offset, m.object_key) <= (c.ck_minute, c.ck_offset, c.object_key)
  AND m.modified_at > c.written_at
