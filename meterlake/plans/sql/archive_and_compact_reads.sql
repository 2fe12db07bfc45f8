SELECT if(reading_date_time < '2013-01-01', 'archive', 'live') AS store, reading_type,
       strftime(reading_date_time, '%Y%m%d') AS date_str, count(*) AS n_reads, count(DISTINCT meter_id) AS n_meters,
       sum(reading_value) AS total_value,
       count(*) FILTER (reading_date_time < '2013-01-01' AND load_date >= '2013-01-08') AS n_moved
FROM readings
GROUP BY ALL
