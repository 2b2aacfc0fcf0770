-- Saved positions for prefix ro_ and range 202510312350 to 202511010009: latest value per partition key.
WITH {{latest}}, k AS (
  SELECT *, substr(checkpoint_key, length('ro_202510312350_202511010009_') + 1) AS part,
         regexp_extract(object_key,
           '^topics/([^/]+)/[^/]+/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/([0-9]{2})/([0-9]+)/.+$',
           ['topic', 'y', 'mo', 'd', 'h', 'mi', 'p']) AS vf,
         regexp_extract(object_key, '([^/]*)$', 1) AS name
  FROM latest
  WHERE starts_with(checkpoint_key, 'ro_202510312350_202511010009_')
)
SELECT CAST(part AS INTEGER) AS partition_id, object_key,
       CASE WHEN ok THEN TRY_CAST(vf.y || vf.mo || vf.d || vf.h || vf.mi AS BIGINT) END AS minute_id,
       CASE WHEN ok THEN TRY_CAST(regexp_extract(name,
         '^(.+?)\.(\d{4})\.(\d\d)\.(\d\d)\.(\d\d)\.(\d\d)\.(\d+)\.(\d+)\.(\d+)(?:\.(.+))?$', 8) AS BIGINT) END AS batch_offset,
       version
FROM (
  SELECT *, coalesce(object_key <> '' AND regexp_matches(name,
           '^(.+?)\.(\d{4})\.(\d\d)\.(\d\d)\.(\d\d)\.(\d\d)\.(\d+)\.(\d+)\.(\d+)(?:\.(.+))?$'), false) AS ok
  FROM k
) x
WHERE regexp_matches(part, '^(0|[1-9][0-9]*)$') AND TRY_CAST(part AS INTEGER) IS NOT NULL
