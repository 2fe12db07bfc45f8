SELECT meter_id, reading_date_time, error_value, lat, lon
FROM readings JOIN meter_geo USING (meter_id)
WHERE reading_type = 'ERR' AND reading_date_time BETWEEN '2013-06-01' AND '2014-01-01'
