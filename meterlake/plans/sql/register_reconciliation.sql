WITH registers AS (
    SELECT meter_id, reading_date_time AS from_time, max(reading_value) AS total
    FROM readings
    WHERE reading_type = 'AGG' AND obis_code = '1.8.0' AND reading_value IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT meter_id, from_time, lead(from_time) OVER later AS to_time,
           round(lead(total) OVER later - total, 3) AS register_kwh
    FROM registers
    WINDOW later AS (PARTITION BY meter_id ORDER BY from_time)
    QUALIFY to_time IS NOT NULL
), compared AS (
    SELECT s.*, round(coalesce(sum(reading_value), 0), 3) AS interval_kwh
    FROM spans s LEFT JOIN (FROM readings WHERE reading_type = 'INT' AND obis_code IS DISTINCT FROM '3.8.0') r
        ON r.meter_id = s.meter_id AND reading_date_time >= from_time AND reading_date_time < to_time
    GROUP BY ALL
)
SELECT *, CASE WHEN register_kwh < 0 THEN 'reset' WHEN interval_kwh = register_kwh THEN 'match'
               WHEN interval_kwh < register_kwh THEN 'short' ELSE 'over' END AS status
FROM compared
