SELECT meter_id, date_trunc('hour', reading_date_time) AS hour_start, sum(reading_value) AS consumption
FROM readings
WHERE reading_type = 'INT' AND reading_date_time >= '2013-06-01' AND reading_date_time < '2014-01-01'
  AND meter_id IN (SELECT DISTINCT meter_id FROM readings ORDER BY meter_id LIMIT 50)
GROUP BY ALL
