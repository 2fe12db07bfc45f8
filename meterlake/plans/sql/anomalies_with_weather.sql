WITH scored AS (
    SELECT *, (CASE WHEN consumption < yhat_lower THEN -1 WHEN consumption > yhat_upper THEN 1 ELSE 0 END)::BIGINT
                  AS anomaly,
           CASE anomaly WHEN -1 THEN (yhat_lower - consumption) / nullif(consumption, 0)
                        WHEN 1 THEN (consumption - yhat_upper) / nullif(consumption, 0) ELSE 0 END AS importance
    FROM band_history
), weather AS (
    SELECT observed_at::DATE AS ds, avg(temperature) AS temperature, avg(apparenttemperature) AS apparenttemperature
    FROM weather_hourly
    GROUP BY ALL
)
SELECT meter_id, ds, consumption, anomaly, importance, temperature, apparenttemperature
FROM scored JOIN weather USING (ds)
