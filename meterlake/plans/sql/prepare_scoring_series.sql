WITH hourly AS (
    SELECT meter_id, date_trunc('hour', reading_date_time) AS hour_start, sum(reading_value) AS kwh, count(*) AS n
    FROM readings
    WHERE reading_type = 'INT' AND reading_value IS NOT NULL
      AND reading_date_time >= '2013-06-01' AND reading_date_time < '2014-01-01'
    GROUP BY ALL
), hours AS (
    SELECT meter_id, max(hour_start) AS last_hour,
           unnest(generate_series(min(hour_start), TIMESTAMP '2014-01-07 23:00:00', INTERVAL 1 HOUR)) AS hour_start
    FROM hourly
    GROUP BY meter_id
), weather AS (
    SELECT date_trunc('hour', observed_at) AS hour_start, avg(temperature) AS t, avg(humidity) AS h,
           avg(apparenttemperature) AS a
    FROM weather_hourly
    GROUP BY ALL
)
SELECT meter_id, min(hour_start) AS series_start,
       list(coalesce(kwh, 0) ORDER BY hour_start) FILTER (hour_start <= last_hour) AS target,
       list(t ORDER BY hour_start) AS temperature, list(h ORDER BY hour_start) AS humidity,
       list(a ORDER BY hour_start) AS apparenttemperature
FROM hours LEFT JOIN hourly USING (meter_id, hour_start) LEFT JOIN weather USING (hour_start)
GROUP BY meter_id
