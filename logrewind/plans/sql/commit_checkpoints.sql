-- Checkpoint rows the replay writes: per partition with pending objects, its last pending object.
WITH {{manifest}}, {{latest}}, {{replay_range}}
SELECT 'edge-events>edge-replay_202510312350_202511010009_' || CAST(partition_id AS VARCHAR) AS checkpoint_key,
       partition_id,
       arg_max(object_key, (minute_id, batch_offset, object_key)) AS object_key
FROM pending GROUP BY partition_id
