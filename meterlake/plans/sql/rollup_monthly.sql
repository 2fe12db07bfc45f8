SELECT meter_id, year(reading_date_time)::INT AS year, month(reading_date_time)::INT AS month,
       sum(reading_value) AS aggregated_consumption
FROM readings
WHERE reading_type = 'INT'
GROUP BY ALL
