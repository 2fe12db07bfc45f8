SELECT 'consumption' AS source, year(reading_date_time)::INT AS year, meter_id FROM readings WHERE reading_type = 'INT'
UNION
SELECT 'anomaly', year(ds)::INT, meter_id FROM band_history
