WITH latest AS (
    FROM forecast_history QUALIFY forecast_start = max(forecast_start) OVER (PARTITION BY meter_id)
), points AS (
    SELECT meter_id, 'actual' AS series, reading_date_time::DATE AS ds, reading_value AS energy
    FROM readings
    WHERE reading_type = 'INT' AND reading_date_time >= '2013-12-01' AND reading_date_time < '2014-01-01'
    UNION ALL
    SELECT meter_id, 'forecast', forecast_time::DATE, consumption FROM latest
)
SELECT meter_id, series, ds, sum(energy) AS kwh, sum(energy) * 0.11 * 10 AS cost FROM points GROUP BY ALL
