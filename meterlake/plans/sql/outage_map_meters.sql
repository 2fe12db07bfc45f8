WITH markers AS (
    SELECT DISTINCT meter_id, error_value, lat, lon
    FROM readings JOIN meter_geo USING (meter_id)
    WHERE reading_type = 'ERR' AND reading_date_time BETWEEN '2013-06-01' AND '2014-01-01'
)
SELECT *, row_number() OVER (ORDER BY meter_id, error_value NULLS LAST, lat NULLS LAST, lon NULLS LAST) <= 500 AS on_map
FROM markers
