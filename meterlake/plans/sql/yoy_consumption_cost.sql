WITH weekly AS (
    SELECT meter_id, year(reading_date_time) AS y, month(reading_date_time) AS m, week(reading_date_time) AS wk,
           round(sum(reading_value), 6) AS kwh
    FROM readings
    WHERE reading_type = 'INT'
    GROUP BY ALL
), observed AS (
    SELECT DISTINCT year(observed_at) AS y, month(observed_at) AS m, week(observed_at) AS wk,
           date_trunc('week', observed_at)::DATE AS week_start
    FROM weather_hourly
), pairs AS (
    SELECT DISTINCT meter_id, y, week_start, kwh FROM weekly JOIN observed USING (y, m, wk) WHERE y IN (2012, 2013)
)
SELECT meter_id, avg(kwh) FILTER (y = 2013) AS mean_kwh, avg(kwh) FILTER (y = 2012) AS previous_mean_kwh,
       mean_kwh * 0.11 AS mean_cost, previous_mean_kwh * 0.11 AS previous_mean_cost
FROM pairs
GROUP BY meter_id
