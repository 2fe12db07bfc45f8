WITH hourly AS (
    SELECT meter_id, date_trunc('hour', reading_date_time) AS hour_start, sum(reading_value) AS kwh, count(*) AS n
    FROM readings
    WHERE reading_type = 'INT' AND reading_value IS NOT NULL
      AND reading_date_time >= '2013-06-01' AND reading_date_time < '2014-01-01'
    GROUP BY ALL
), hours AS (
    SELECT meter_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM hourly
    GROUP BY meter_id
), splits AS (
    SELECT *, 'test' AS split FROM hours
    UNION ALL SELECT *, 'train' FROM hours WHERE hour_start <= '2013-12-17 23:00:00'
)
SELECT meter_id, split, min(hour_start) AS series_start, count(*)::INT AS n_hours,
       list(coalesce(kwh, 0) ORDER BY hour_start) AS target
FROM splits LEFT JOIN hourly USING (meter_id, hour_start)
GROUP BY ALL
