WITH stated AS (
    SELECT meter_id, max(daily_outages) AS daily, max(weekly_outages) AS weekly, max(monthly_outages) AS monthly
    FROM site_addresses
    WHERE meter_id <> 'ID'
    GROUP BY ALL
), starts AS (
    SELECT meter_id, reading_date_time AS t
    FROM readings
    WHERE reading_type = 'ERR' AND t < '2014-01-01'
    QUALIFY coalesce(t > lag(t) OVER (PARTITION BY meter_id ORDER BY t) + INTERVAL 30 MINUTE, true)
), active AS (
    SELECT DISTINCT meter_id FROM readings WHERE reading_date_time >= '2013-12-02' AND reading_date_time < '2014-01-01'
), counted AS (
    SELECT meter_id, count(*) FILTER (t >= '2013-12-31') AS daily, count(*) FILTER (t >= '2013-12-25') AS weekly,
           count(*) FILTER (t >= '2013-12-02') AS monthly
    FROM active LEFT JOIN starts USING (meter_id)
    GROUP BY ALL
)
SELECT meter_id, coalesce(c.daily, s.daily)::INT AS daily_outages, coalesce(c.weekly, s.weekly)::INT AS weekly_outages,
       coalesce(c.monthly, s.monthly)::INT AS monthly_outages,
       CASE WHEN c.meter_id IS NULL THEN 'kept' WHEN s.meter_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM stated s FULL JOIN counted c USING (meter_id)
