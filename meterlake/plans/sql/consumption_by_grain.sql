WITH reads AS (
    SELECT meter_id, reading_date_time AS t, reading_value
    FROM readings
    WHERE reading_type = 'INT' AND year(reading_date_time) = 2013
), periods AS (
    SELECT *, 'daily' AS grain, strftime(t, '%Y%m%d')::INT AS period FROM reads
    UNION ALL SELECT *, 'weekly', week(t)::INT FROM reads
    UNION ALL SELECT *, 'monthly', month(t)::INT FROM reads
)
SELECT meter_id, grain, period, sum(reading_value) AS consumption FROM periods GROUP BY ALL
