WITH reads AS (SELECT * REPLACE (coalesce(obis_code, '') AS obis_code) FROM readings)
SELECT meter_id, obis_code, reading_type, reading_date_time, reading_value, error_value, load_date,
       count(*) OVER versions AS n_versions
FROM reads
WINDOW versions AS (PARTITION BY meter_id, obis_code, reading_type, reading_date_time)
QUALIFY row_number() OVER (
    versions ORDER BY load_date DESC, reading_value DESC NULLS LAST, error_value DESC NULLS LAST
) = 1
