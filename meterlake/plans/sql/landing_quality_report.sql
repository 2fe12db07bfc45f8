WITH fields AS (
    SELECT file_name, nullif(trim(meter_id, ' '), '') AS meter, nullif(trim(obis_code, ' '), '') AS obis,
           trim(reading_time, ' ') AS t, trim(reading_value, ' ') AS value, trim(reading_type, ' ') AS kind
    FROM landing_reads
), judged AS (
    SELECT *, CASE
        WHEN meter IS NULL THEN 'no_meter'
        WHEN t LIKE '0000%' OR try_strptime(t[:8], '%Y%m%d') IS NULL
             OR NOT regexp_full_match(t, '[0-9]{8}([01][0-9]|2[0-3])24[0-5][0-9][0-5][0-9]') THEN 'bad_time'
        WHEN kind IS NULL OR kind NOT IN ('INT', 'AGG', 'ERR') THEN 'bad_type'
        ELSE 'accepted' END AS outcome
    FROM fields
)
SELECT file_name, count(*) AS n_rows,
       count(*) FILTER (outcome = 'no_meter') AS n_no_meter,
       count(*) FILTER (outcome = 'bad_time') AS n_bad_time,
       count(*) FILTER (outcome = 'bad_type') AS n_bad_type,
       count(*) FILTER (outcome = 'accepted') AS n_accepted,
       count(*) FILTER (outcome = 'accepted' AND kind <> 'ERR'
                        AND NOT regexp_full_match(coalesce(value, ''), '-?[0-9]+([.][0-9]+)?')) AS n_no_value,
       n_accepted - count(DISTINCT (meter, obis, t, kind)) FILTER (outcome = 'accepted') AS n_repeats
FROM judged
GROUP BY file_name
