-- Source partitions present in each minute of edge-events, with their object counts.
WITH {{manifest}}
SELECT minute_id, partition_id, count(*) AS objects
FROM manifest WHERE topic = 'edge-events'
GROUP BY minute_id, partition_id
