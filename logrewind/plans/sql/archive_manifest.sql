-- Typed edge-events objects from their keys: folder minute and partition, name offset, count and codec.
WITH keys AS (
  SELECT object_key, size_bytes,
         regexp_extract(object_key,
           '^topics/([^/]+)/[^/]+/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/([0-9]{2})/([0-9]+)/.+$',
           ['topic', 'y', 'mo', 'd', 'h', 'mi', 'p']) AS f,
         regexp_extract(object_key, '([^/]*)$', 1) AS name
  FROM archive_objects
  WHERE NOT ends_with(object_key, '/')
), named AS (
  SELECT *, regexp_extract(name,
           '^(.+?)\.(\d{4})\.(\d\d)\.(\d\d)\.(\d\d)\.(\d\d)\.(\d+)\.(\d+)\.(\d+)(?:\.(.+))?$',
           ['t', 'y', 'mo', 'd', 'h', 'mi', 'p', 'off', 'cnt', 'tail']) AS g
  FROM keys
  WHERE f.topic <> '' AND TRY_CAST(f.p AS INTEGER) IS NOT NULL
    AND regexp_matches(name, '^(.+?)\.(\d{4})\.(\d\d)\.(\d\d)\.(\d\d)\.(\d\d)\.(\d+)\.(\d+)\.(\d+)(?:\.(.+))?$')
)
SELECT object_key, f.topic AS topic,
       CAST(f.y || f.mo || f.d || f.h || f.mi AS BIGINT) AS minute_id,
       CAST(f.p AS INTEGER) AS partition_id,
       CAST(g.off AS BIGINT) AS batch_offset,
       TRY_CAST(g.cnt AS INTEGER) AS declared_count,
       CASE WHEN g.tail <> '' AND regexp_extract(g.tail, '([^.]*)$', 1) IN ('gz', 'bz2', 'lzo')
            THEN regexp_extract(g.tail, '([^.]*)$', 1) ELSE 'none' END AS codec,
       size_bytes
FROM named
WHERE f.topic = 'edge-events'
