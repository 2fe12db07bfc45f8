WITH covered AS (
    SELECT DISTINCT meter_id, reading_date_time::DATE AS ds
    FROM readings
    WHERE reading_type = 'INT' AND reading_value IS NOT NULL
), gaps AS (
    SELECT meter_id, ds + 1 AS gap_start, lead(ds) OVER (PARTITION BY meter_id ORDER BY ds) - 1 AS gap_end
    FROM covered
    QUALIFY gap_start <= gap_end
)
SELECT g.meter_id, gap_start, gap_end, (gap_end - gap_start + 1)::INT AS n_days, count(r.meter_id) AS n_error_reads
FROM gaps g LEFT JOIN (FROM readings WHERE reading_type = 'ERR') r
    ON r.meter_id = g.meter_id AND r.reading_date_time::DATE BETWEEN gap_start AND gap_end
GROUP BY ALL
