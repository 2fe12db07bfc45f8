SELECT row_number() OVER (ORDER BY reading_date_time, reading_value NULLS LAST) AS seq, reading_date_time, reading_value
FROM readings
WHERE reading_date_time BETWEEN '2013-12-01 08:00:00' AND '2014-01-11 07:59:59'
