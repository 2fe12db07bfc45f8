SELECT meter_id, isoyear(reading_date_time)::INT AS iso_year, week(reading_date_time)::INT AS week_of_year,
       sum(reading_value) AS aggregated_consumption
FROM readings
WHERE reading_type = 'INT'
GROUP BY ALL
