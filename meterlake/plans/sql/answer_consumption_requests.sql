WITH asked AS (
    SELECT *, meter_id IS NOT NULL AND grain IS NOT NULL
              AND coalesce(regexp_full_match(request_year, '[0-9]{4}'), false) AS is_valid
    FROM api_requests
    WHERE route = 'consumption'
)
SELECT request_id,
       coalesce(CASE grain WHEN 'weekly' THEN week(t) WHEN 'monthly' THEN month(t)
                           ELSE strftime(t, '%Y%m%d')::INT END, 0)::INT AS period,
       CASE WHEN NOT is_valid THEN 'invalid' WHEN t IS NULL THEN 'empty' ELSE 'ok' END AS status,
       sum(reading_value) AS consumption
FROM asked a LEFT JOIN (SELECT *, reading_date_time AS t FROM readings WHERE reading_type = 'INT') r
    ON r.meter_id = a.meter_id AND year(t) = CASE WHEN is_valid THEN try_cast(request_year AS INT) END
GROUP BY ALL
