-- edge-events objects of [202510312350, 202511010009] strictly after their partition's checkpoint.
WITH {{manifest}}, {{latest}}, {{replay_range}}
SELECT object_key, minute_id, partition_id, batch_offset, codec FROM pending
