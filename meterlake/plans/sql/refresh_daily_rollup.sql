WITH reads AS (
    SELECT *, strftime(reading_date_time, '%Y%m%d') AS date_str,
           bool_or(load_date >= DATE '2014-01-01') OVER (PARTITION BY reading_date_time::DATE) AS refreshed
    FROM readings
)
SELECT meter_id, date_str, sum(reading_value) AS aggregated_consumption, refreshed
FROM reads
WHERE reading_type = 'INT'
GROUP BY ALL
