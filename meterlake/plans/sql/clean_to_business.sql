SELECT reading_type, strftime(reading_date_time, '%Y%m%d') AS date_str, count(*) AS n_reads,
       count(DISTINCT meter_id) AS n_meters, sum(reading_value) AS total_value,
       min(reading_date_time) AS first_time, max(reading_date_time) AS last_time
FROM readings
GROUP BY ALL
