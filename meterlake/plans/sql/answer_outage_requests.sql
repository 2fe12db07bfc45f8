WITH asked AS (
    SELECT request_id, error_code, try_cast(data_start AS TIMESTAMP) AS from_time,
           try_cast(data_end AS TIMESTAMP) AS to_time
    FROM api_requests
    WHERE route = 'outage' AND data_start NOT LIKE '0000%'
      AND regexp_full_match(data_start, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      AND regexp_full_match(data_end, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
)
SELECT request_id, meter_id, reading_date_time, strftime(reading_date_time, '%Y%m%d') AS date_str, error_value, lat, lon
FROM readings JOIN meter_geo USING (meter_id) JOIN asked ON reading_date_time BETWEEN from_time AND to_time
WHERE reading_type = 'ERR' AND (coalesce(error_code, '') = '' OR error_value = error_code)
