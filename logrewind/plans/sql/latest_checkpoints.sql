-- Current value of each checkpoint key: the row of its highest version; writes counts distinct versions.
SELECT checkpoint_key,
       arg_max({'v': object_key}, version).v AS object_key,
       max(version) AS version,
       arg_max(written_at, version) AS written_at,
       count(DISTINCT version) AS writes
FROM replay_checkpoints
GROUP BY checkpoint_key
