WITH scored AS (
    SELECT *, (CASE WHEN consumption < yhat_lower THEN -1 WHEN consumption > yhat_upper THEN 1 ELSE 0 END)::BIGINT
                  AS anomaly,
           CASE anomaly WHEN -1 THEN (yhat_lower - consumption) / nullif(consumption, 0)
                        WHEN 1 THEN (consumption - yhat_upper) / nullif(consumption, 0) ELSE 0 END AS importance
    FROM band_history
), asked AS (
    SELECT request_id, meter_id, outlier_only, try_cast(data_start AS DATE) AS from_day,
           try_cast(data_end AS DATE) AS until_day
    FROM api_requests
    WHERE route = 'anomaly' AND outlier_only IS NOT NULL AND data_start NOT LIKE '0000%'
      AND regexp_full_match(data_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND regexp_full_match(data_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT request_id, meter_id, ds, consumption, yhat_lower, yhat_upper, anomaly, importance
FROM asked JOIN scored USING (meter_id)
WHERE ds >= from_day AND ds < until_day AND (outlier_only <> '1' OR anomaly <> 0)
