WITH links AS (
    SELECT DISTINCT trim(split_part(line, ';', 1), ' ') AS customer_id, trim(split_part(line, ';', 8), ' ') AS meter_id
    FROM customer_lines
    WHERE len(string_split(line, ';')) IN (8, 10) AND customer_id <> '' AND meter_id <> ''
)
SELECT customer_id, year(reading_date_time)::INT AS year, month(reading_date_time)::INT AS month,
       count(DISTINCT meter_id) AS n_meters, sum(reading_value) AS kwh, sum(reading_value) * 0.11 AS cost
FROM readings JOIN links USING (meter_id)
WHERE reading_type = 'INT' AND reading_value IS NOT NULL
GROUP BY ALL
