WITH hourly AS (
    SELECT meter_id, date_trunc('hour', reading_date_time) AS hour_start, sum(reading_value) AS kwh
    FROM readings
    WHERE reading_type = 'INT' AND reading_value IS NOT NULL
      AND reading_date_time >= DATE '2014-01-01' - 56 AND reading_date_time < '2014-01-01'
    GROUP BY ALL
), horizon AS (
    SELECT meter_id, TIMESTAMP '2014-01-01' + to_hours(unnest(range(168))) AS forecast_time FROM hourly GROUP BY meter_id
), lookups AS (
    SELECT *, forecast_time - to_hours(168 * unnest(range(1, 9))) AS hour_start FROM horizon
)
SELECT meter_id, forecast_time, count(kwh)::INT AS n_samples, coalesce(quantile_cont(kwh, 0.9), 0) AS consumption
FROM lookups LEFT JOIN hourly USING (meter_id, hour_start)
GROUP BY ALL
