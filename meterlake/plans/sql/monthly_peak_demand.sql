WITH current_reads AS (
    FROM readings
    WHERE reading_type = 'INT'
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, coalesce(obis_code, ''), reading_date_time
        ORDER BY load_date DESC, reading_value DESC NULLS LAST
    ) = 1
), hourly AS (
    SELECT meter_id, date_trunc('hour', reading_date_time) AS hour_start, round(sum(reading_value), 6) AS kwh,
           max(reading_date_time) AS last_time
    FROM current_reads
    WHERE reading_value IS NOT NULL
    GROUP BY ALL
), interval_days AS (
    SELECT *, count(*) OVER same_day = 24 AS is_whole
    FROM hourly
    WINDOW same_day AS (PARTITION BY meter_id, hour_start::DATE)
    QUALIFY max(last_time) OVER same_day > hour_start::DATE
)
SELECT meter_id, date_trunc('month', hour_start)::DATE AS month_start, count(DISTINCT hour_start::DATE) AS n_days,
       count(*) FILTER (is_whole) // 24 AS n_whole_days,
       first(hour_start ORDER BY kwh DESC, hour_start) AS peak_hour, max(kwh) AS peak_kwh,
       CASE WHEN max(kwh) > 0 THEN avg(kwh) FILTER (is_whole) / max(kwh) END AS load_factor
FROM interval_days
GROUP BY ALL
