SELECT meter_id, if(consumption < yhat_lower, -1, 1)::BIGINT AS anomaly, date_trunc('week', ds)::DATE AS week_start,
       sum(consumption * 0.11 * 10) AS cost
FROM band_history
WHERE consumption < yhat_lower OR consumption > yhat_upper
GROUP BY ALL
