-- Typed request bounds (exactly 12 ASCII digits forming a calendar minute) and inclusive range length.
WITH b AS (
  SELECT request_id,
         CASE WHEN regexp_matches(range_start, '^[0-9]{12}$') THEN try_strptime(range_start, '%Y%m%d%H%M') END AS s,
         CASE WHEN regexp_matches(range_end, '^[0-9]{12}$') THEN try_strptime(range_end, '%Y%m%d%H%M') END AS e,
         range_start, range_end
  FROM replay_requests
)
SELECT request_id,
       CASE WHEN s IS NOT NULL THEN CAST(range_start AS BIGINT) END AS start_minute,
       CASE WHEN e IS NOT NULL THEN CAST(range_end AS BIGINT) END AS end_minute,
       s IS NOT NULL AND e IS NOT NULL AS valid,
       CASE WHEN s IS NOT NULL AND e IS NOT NULL
            THEN greatest(date_diff('minute', s, e) + 1, 0) END AS minutes
FROM b
