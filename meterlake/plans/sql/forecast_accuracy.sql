WITH points AS (
    SELECT meter_id, forecast_start, forecast_time, max(consumption) AS forecast
    FROM forecast_history
    WHERE consumption IS NOT NULL
    GROUP BY ALL
), actuals AS (
    SELECT meter_id, date_trunc('hour', reading_date_time) AS forecast_time, round(sum(reading_value), 6) AS actual
    FROM readings
    WHERE reading_type = 'INT' AND reading_value IS NOT NULL
    GROUP BY ALL
)
SELECT forecast_start, (1 + floor((epoch_us(forecast_time) - epoch_us(forecast_start)) / 86400e6))::INT AS lead_day,
       count(*) AS n_points, avg((actual <= forecast)::INT) AS coverage, avg(abs(actual - forecast)) AS mean_abs_error,
       avg(abs(actual - forecast) * if(actual > forecast, 0.9, 0.1)) AS mean_quantile_loss
FROM points JOIN actuals USING (meter_id, forecast_time)
GROUP BY ALL
