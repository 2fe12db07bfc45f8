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
)
SELECT meter_id, hour_start, coalesce(kwh, 0) AS consumption, coalesce(n, 0) AS n_reads
FROM hours LEFT JOIN hourly USING (meter_id, hour_start)
