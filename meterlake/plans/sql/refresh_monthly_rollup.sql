WITH reads AS (
    SELECT *, bool_or(load_date >= DATE '2014-01-01')
                  OVER (PARTITION BY date_trunc('month', reading_date_time)) AS refreshed
    FROM readings
)
SELECT meter_id, year(reading_date_time)::INT AS year, month(reading_date_time)::INT AS month,
       sum(reading_value) AS aggregated_consumption, refreshed
FROM reads
WHERE reading_type = 'INT'
GROUP BY ALL
