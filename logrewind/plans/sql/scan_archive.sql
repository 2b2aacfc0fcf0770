-- win.notices objects with folder minute in [202510312200, 202511010329], content as stored.
WITH {{manifest}}
SELECT object_key, minute_id, partition_id, batch_offset, codec, content
FROM manifest
WHERE topic = 'win.notices' AND minute_id BETWEEN 202510312200 AND 202511010329
