WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.quantiles."0.9"[*]') END AS items
    FROM model_responses
), newest AS (
    FROM parsed
    WHERE len(items) = 168
      AND len(list_filter(items, lambda item: NOT regexp_full_match(item::VARCHAR, 'null|-?[0-9][0-9.eE+-]*'))) = 0
    QUALIFY row_number() OVER (PARTITION BY meter_id, forecast_start ORDER BY response_id DESC) = 1
)
SELECT meter_id, forecast_start, forecast_start + to_hours(unnest(range(168))) AS forecast_time,
       unnest(items)::DOUBLE AS consumption, 'new' AS origin
FROM newest
UNION ALL
SELECT *, 'kept' FROM forecast_history ANTI JOIN newest USING (meter_id, forecast_start)
