WITH towns AS (
    SELECT meter_id, min(municipality) AS name FROM site_addresses WHERE meter_id <> 'ID' GROUP BY ALL
), days AS (
    SELECT coalesce(name, '(unknown)') AS town, reading_date_time::DATE AS ds, round(sum(reading_value), 6) AS kwh,
           count(DISTINCT meter_id) AS n_meters
    FROM readings LEFT JOIN towns USING (meter_id)
    WHERE reading_type = 'INT' AND reading_value IS NOT NULL
    GROUP BY ALL
)
SELECT town, year(ds)::INT AS year, month(ds)::INT AS month, ds AS peak_day, kwh AS peak_kwh, n_meters,
       avg(kwh) OVER town_month AS mean_daily_kwh
FROM days
WINDOW town_month AS (PARTITION BY town, year(ds), month(ds))
QUALIFY row_number() OVER (town_month ORDER BY kwh DESC, ds) = 1
