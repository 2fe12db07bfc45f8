WITH numbered AS (
    SELECT meter_id, (row_number() OVER (ORDER BY meter_id) - 1) // 25 + 1 AS batch_no FROM readings GROUP BY meter_id
)
SELECT batch_no, min(meter_id) AS first_meter, max(meter_id) AS last_meter, count(*) AS n_meters
FROM numbered
GROUP BY ALL
