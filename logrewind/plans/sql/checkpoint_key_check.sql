-- Each distinct checkpoint key: whether it parses as <prefix><start>_<end>_<partition>, and its parts.
WITH keys AS (
  SELECT DISTINCT checkpoint_key,
         regexp_extract(checkpoint_key, '^(.*)([0-9]{12})_([0-9]{12})_([0-9]+)$', ['pre', 's', 'e', 'p']) AS kp
  FROM replay_checkpoints
), judged AS (
  SELECT *, coalesce(regexp_matches(checkpoint_key, '^(.+)([0-9]{12})_([0-9]{12})_([0-9]+)$')
                     AND try_strptime(kp.s, '%Y%m%d%H%M') IS NOT NULL
                     AND try_strptime(kp.e, '%Y%m%d%H%M') IS NOT NULL
                     AND TRY_CAST(kp.p AS INTEGER) IS NOT NULL, false) AS valid
  FROM keys
)
SELECT checkpoint_key, valid,
       CASE WHEN valid THEN kp.pre END AS prefix,
       CASE WHEN valid THEN CAST(kp.s AS BIGINT) END AS range_start,
       CASE WHEN valid THEN CAST(kp.e AS BIGINT) END AS range_end,
       CASE WHEN valid THEN CAST(kp.p AS INTEGER) END AS partition_id
FROM judged
