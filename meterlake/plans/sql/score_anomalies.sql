WITH scored AS (
    SELECT *, (CASE WHEN consumption < yhat_lower THEN -1 WHEN consumption > yhat_upper THEN 1 ELSE 0 END)::BIGINT
                  AS anomaly,
           CASE anomaly WHEN -1 THEN (yhat_lower - consumption) / nullif(consumption, 0)
                        WHEN 1 THEN (consumption - yhat_upper) / nullif(consumption, 0) ELSE 0 END AS importance
    FROM band_history
)
SELECT meter_id, ds, run_date, consumption, yhat_lower, yhat_upper, anomaly, importance FROM scored
