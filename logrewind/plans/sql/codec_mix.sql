-- Objects, bytes and empty objects per topic and codec over all manifest objects.
WITH keys AS (
  SELECT object_key, size_bytes,
         regexp_extract(object_key,
           '^topics/([^/]+)/[^/]+/[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[0-9]{2}/([0-9]+)/.+$', ['topic', 'p']) AS f,
         regexp_extract(object_key, '([^/]*)$', 1) AS name
  FROM archive_objects WHERE NOT ends_with(object_key, '/')
), m AS (
  SELECT f.topic AS topic, size_bytes,
         regexp_extract(name, '^(.+?)\.(\d{4})\.(\d\d)\.(\d\d)\.(\d\d)\.(\d\d)\.(\d+)\.(\d+)\.(\d+)(?:\.(.+))?$',
                        ['t', 'y', 'mo', 'd', 'h', 'mi', 'p', 'off', 'cnt', 'tail']).tail AS tail
  FROM keys
  WHERE f.topic <> '' AND TRY_CAST(f.p AS INTEGER) IS NOT NULL
    AND regexp_matches(name, '^(.+?)\.(\d{4})\.(\d\d)\.(\d\d)\.(\d\d)\.(\d\d)\.(\d+)\.(\d+)\.(\d+)(?:\.(.+))?$')
)
SELECT topic,
       CASE WHEN tail <> '' AND regexp_extract(tail, '([^.]*)$', 1) IN ('gz', 'bz2', 'lzo')
            THEN regexp_extract(tail, '([^.]*)$', 1) ELSE 'none' END AS codec,
       count(*) AS objects, sum(size_bytes) AS bytes,
       count(*) FILTER (WHERE size_bytes = 0) AS empty_objects
FROM m GROUP BY ALL
