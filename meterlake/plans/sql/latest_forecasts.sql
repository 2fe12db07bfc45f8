SELECT * FROM forecast_history QUALIFY forecast_start = max(forecast_start) OVER (PARTITION BY meter_id)
