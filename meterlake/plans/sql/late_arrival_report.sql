WITH delayed AS (
    SELECT *, (load_date - reading_date_time::DATE)::INT AS delay FROM readings
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY load_date ORDER BY delay) * 100
              >= count(*) OVER (PARTITION BY load_date) * 99 AS covers
    FROM delayed
)
SELECT load_date, count(*) AS n_reads, count(*) FILTER (delay > 1) AS n_late,
       count(DISTINCT meter_id) FILTER (delay > 1) AS n_late_meters,
       count(DISTINCT reading_date_time::DATE) FILTER (delay > 1) AS n_reopened_dates,
       max(delay) AS max_delay, min(delay) FILTER (covers) AS p99_delay
FROM ranked
GROUP BY load_date
