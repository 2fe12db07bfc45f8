WITH latest AS (
    FROM forecast_history QUALIFY forecast_start = max(forecast_start) OVER (PARTITION BY meter_id)
), forecast AS (
    SELECT meter_id, week(forecast_time)::INT AS week_of_year, dayname(forecast_time) AS weekday,
           hour(forecast_time)::INT AS hour, sum(consumption) AS forecast_kwh
    FROM latest
    GROUP BY ALL
), actual AS (
    SELECT meter_id, week(reading_date_time)::INT AS week_of_year, dayname(reading_date_time) AS weekday,
           hour(reading_date_time)::INT AS hour, sum(reading_value) AS actual_kwh
    FROM readings
    WHERE reading_type = 'INT' AND year(reading_date_time) = 2013
    GROUP BY ALL
)
SELECT * FROM actual JOIN forecast USING (meter_id, week_of_year, weekday, hour)
