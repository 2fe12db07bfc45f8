WITH latest AS (
    FROM forecast_history QUALIFY forecast_start = max(forecast_start) OVER (PARTITION BY meter_id)
), coming AS (
    SELECT meter_id, sum(consumption) * 0.11 * 10 AS forecast_cost FROM latest GROUP BY ALL
), weeks AS (
    SELECT meter_id, week(reading_date_time), sum(reading_value * 0.11 * 10) AS cost
    FROM readings
    WHERE reading_type = 'INT' AND reading_value IS NOT NULL AND year(reading_date_time) = 2013
    GROUP BY ALL
), usual AS (
    SELECT meter_id, avg(cost) AS avg_weekly_cost FROM weeks GROUP BY ALL
)
SELECT meter_id, avg_weekly_cost, forecast_cost,
       (forecast_cost - avg_weekly_cost) / nullif(avg_weekly_cost, 0) AS cost_change
FROM usual FULL JOIN coming USING (meter_id)
