SELECT meter_id, year(reading_date_time)::INT AS year, reading_type, count(*) AS n_reads,
       count(error_value) AS n_error_values, sum(reading_value) AS total_value, max(reading_date_time) AS last_time
FROM readings
WHERE coalesce(length(error_value), 0) <= 16 AND coalesce(length(obis_code), 0) <= 32 AND length(reading_type) <= 32
GROUP BY ALL
