WITH latest AS (
    FROM band_history
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, ds
        ORDER BY run_date DESC, consumption DESC NULLS LAST, yhat_upper DESC NULLS LAST, yhat_lower DESC NULLS LAST
    ) = 1
), errors AS (
    SELECT meter_id, reading_date_time::DATE AS ds, reading_date_time, error_value,
           count(error_value) OVER (PARTITION BY meter_id, reading_date_time::DATE, error_value) AS frequency
    FROM readings
    WHERE reading_type = 'ERR'
)
SELECT meter_id, ds, yhat_lower - consumption AS shortfall_kwh, count(DISTINCT reading_date_time) AS n_error_times,
       count(reading_date_time) > 0 AS explained, first(error_value ORDER BY frequency DESC, error_value) AS main_error
FROM latest LEFT JOIN errors USING (meter_id, ds)
WHERE consumption < yhat_lower
GROUP BY ALL
