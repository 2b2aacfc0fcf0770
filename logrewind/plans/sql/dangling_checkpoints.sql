-- Latest checkpoint values that are set but name no listed object.
WITH {{latest}}
SELECT checkpoint_key, object_key, version
FROM latest
WHERE object_key IS NOT NULL AND object_key <> ''
  AND object_key NOT IN (SELECT object_key FROM archive_objects)
