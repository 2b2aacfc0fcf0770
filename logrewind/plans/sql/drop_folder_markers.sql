-- The listing without folder markers (keys ending in '/').
SELECT object_key, size_bytes, modified_at FROM archive_objects WHERE NOT ends_with(object_key, '/')
