WITH daily AS (
    SELECT meter_id, reading_date_time::DATE AS ds, sum(reading_value) AS kwh
    FROM readings
    WHERE reading_type = 'INT' AND reading_value IS NOT NULL
    GROUP BY ALL
), weather AS (
    SELECT observed_at::DATE AS ds, avg(temperature) AS t FROM weather_hourly WHERE temperature IS NOT NULL GROUP BY ALL
)
SELECT meter_id, count(*) AS n_days,
       CASE WHEN max(t) - min(t) >= 0.000001 THEN regr_slope(kwh, t) END AS kwh_per_degree,
       CASE WHEN max(t) - min(t) >= 0.000001 THEN regr_intercept(kwh, t) END AS kwh_at_zero
FROM daily JOIN weather USING (ds)
GROUP BY meter_id
