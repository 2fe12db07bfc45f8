SELECT meter_id, if(consumption < yhat_lower, -1, 1)::BIGINT AS anomaly, strftime(ds, '%a') AS weekday,
       count(*) AS n_days
FROM band_history
WHERE consumption < yhat_lower OR consumption > yhat_upper
GROUP BY ALL
