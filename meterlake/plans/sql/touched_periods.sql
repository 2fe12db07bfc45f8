WITH new_reads AS (
    SELECT load_date, reading_date_time::DATE AS ds, count(*) AS n FROM readings GROUP BY ALL
), spans AS (
    SELECT load_date, 'daily' AS grain, ds AS first_day, 1 AS n_days FROM new_reads
    UNION SELECT load_date, 'weekly', date_trunc('week', ds)::DATE, 7 FROM new_reads
    UNION SELECT load_date, 'monthly', date_trunc('month', ds)::DATE, day(last_day(ds)) FROM new_reads
), redo AS (
    SELECT load_date, grain, first_day + unnest(range(n_days))::INT AS ds FROM spans
)
SELECT load_date, grain, strftime(ds, '%Y%m%d') AS date_str, coalesce(n, 0) AS n_new_reads
FROM redo LEFT JOIN new_reads USING (load_date, ds)
