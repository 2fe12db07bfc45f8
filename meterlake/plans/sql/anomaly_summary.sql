SELECT meter_id, year(ds)::INT AS year, if(consumption < yhat_lower, -1, 1)::BIGINT AS anomaly, count(*) AS n_days,
       avg(consumption) AS mean_kwh, avg(consumption) * 0.11 * 10 AS mean_cost
FROM band_history
WHERE consumption < yhat_lower OR consumption > yhat_upper
GROUP BY ALL
