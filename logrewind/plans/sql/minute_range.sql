-- Every calendar minute of each valid request's inclusive range with its folder prefix.
WITH {{requests}}
SELECT request_id, CAST(strftime(t, '%Y%m%d%H%M') AS BIGINT) AS minute_id,
       'topics/' || source_topic || '/minutely/' || strftime(t, '%Y/%m/%d/%H/%M') || '/' AS prefix
FROM requests, LATERAL (SELECT unnest(generate_series(s, e, INTERVAL 1 MINUTE)) AS t)
WHERE valid AND s <= e
