WITH latest AS (
    FROM band_history
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, ds
        ORDER BY run_date DESC, consumption DESC NULLS LAST, yhat_upper DESC NULLS LAST, yhat_lower DESC NULLS LAST
    ) = 1
), flagged AS (
    SELECT *, year(ds)::INT AS year, month(ds)::INT AS month, if(consumption < yhat_lower, -1, 1)::BIGINT AS anomaly,
           round(if(anomaly = -1, yhat_lower - consumption, consumption - yhat_upper) / consumption, 9) AS importance
    FROM latest
    WHERE consumption > 0 AND (consumption < yhat_lower OR consumption > yhat_upper)
)
SELECT year, month, anomaly,
       row_number() OVER (PARTITION BY year, month, anomaly ORDER BY importance DESC, meter_id, ds)::INT AS place,
       meter_id, ds, consumption, importance
FROM flagged
QUALIFY place <= 20
