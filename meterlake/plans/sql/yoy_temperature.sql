WITH pairs AS (
    SELECT DISTINCT year(observed_at)::INT AS year, date_trunc('week', observed_at), apparenttemperature
    FROM weather_hourly
    WHERE year(observed_at) IN (2012, 2013) AND apparenttemperature IS NOT NULL
)
SELECT year, count(*) AS n_pairs, avg(apparenttemperature * 9 / 5 + 32) AS mean_apparent_f FROM pairs GROUP BY ALL
