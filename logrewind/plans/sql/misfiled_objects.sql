-- Objects whose name's minute or partition differs from the folder's.
WITH {{manifest}}
SELECT object_key, topic, minute_id, name_minute, partition_id, name_partition
FROM manifest
WHERE name_minute IS DISTINCT FROM minute_id OR name_partition IS DISTINCT FROM partition_id
