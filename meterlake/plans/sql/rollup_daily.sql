SELECT meter_id, strftime(reading_date_time, '%Y%m%d') AS date_str, sum(reading_value) AS aggregated_consumption
FROM readings
WHERE reading_type = 'INT'
GROUP BY ALL
