WITH current_reads AS (
    FROM readings
    WHERE reading_type = 'INT'
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, coalesce(obis_code, ''), reading_date_time
        ORDER BY load_date DESC, reading_value DESC NULLS LAST
    ) = 1
), daily AS (
    SELECT meter_id, reading_date_time::DATE AS ds, sum(reading_value) AS kwh
    FROM current_reads
    WHERE reading_value IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT meter_id, ds AS last_day, lead(ds) OVER (PARTITION BY meter_id ORDER BY ds) AS next_day
    FROM daily
    QUALIFY next_day > last_day + 1
), anchored AS (
    SELECT meter_id, last_day, next_day - last_day AS distance, unnest(range(1, next_day - last_day)) AS step,
           avg(kwh) FILTER (ds <= last_day) AS earlier, avg(kwh) FILTER (ds >= next_day) AS later
    FROM gaps JOIN daily USING (meter_id)
    WHERE ds BETWEEN last_day - 6 AND next_day + 6
    GROUP BY meter_id, last_day, next_day
)
SELECT meter_id, last_day + step::INT AS ds, (distance - 1)::INT AS gap_days,
       earlier + (later - earlier) * step / distance AS estimated_kwh
FROM anchored
