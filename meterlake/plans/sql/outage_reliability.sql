WITH errors AS (
    SELECT meter_id, reading_date_time AS t,
           t > lag(t) OVER (PARTITION BY meter_id ORDER BY t) + INTERVAL 30 MINUTE AS opens
    FROM readings
    WHERE reading_type = 'ERR'
), outages AS (
    SELECT meter_id, date_trunc('month', min(t))::DATE AS month_start,
           (epoch_us(max(t)) - epoch_us(min(t))) / 60e6 + 30 AS duration
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY meter_id ORDER BY t) AS episode FROM errors)
    GROUP BY meter_id, episode
), served AS (
    SELECT DISTINCT meter_id, date_trunc('month', reading_date_time)::DATE AS month_start FROM readings
), towns AS (
    SELECT meter_id, min(municipality) AS name FROM site_addresses WHERE meter_id <> 'ID' GROUP BY ALL
)
SELECT coalesce(name, '(unknown)') AS town, month_start, count(DISTINCT meter_id) AS n_meters,
       count(duration) AS n_outages, n_outages / n_meters AS saifi,
       coalesce(sum(duration), 0) / n_meters AS saidi_minutes, avg(duration) AS caidi_minutes
FROM served LEFT JOIN outages USING (meter_id, month_start) LEFT JOIN towns USING (meter_id)
GROUP BY town, month_start
