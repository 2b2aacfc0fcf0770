-- Bytes and byte count of each edge-events object with folder minute in [202510312350, 202511010009].
WITH {{manifest}}
SELECT object_key, CAST(octet_length(content) AS BIGINT) AS length, content
FROM manifest
WHERE topic = 'edge-events' AND minute_id BETWEEN 202510312350 AND 202511010009
