-- Per topic and hour: objects, the largest upload lag after the folder minute ends, and objects over an hour late.
WITH {{manifest}}, lags AS (
  SELECT topic, minute_id // 100 * 100 AS hour,
         CAST(floor((epoch_us(modified_at)
           - epoch_us(strptime(CAST(minute_id AS VARCHAR), '%Y%m%d%H%M') + INTERVAL 60 SECOND)) / 1000000.0) AS BIGINT) AS lag
  FROM manifest
)
SELECT topic, hour, count(*) AS objects, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag > 3600) AS late_objects
FROM lags GROUP BY topic, hour
