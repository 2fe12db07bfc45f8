SELECT meter_id, reading_date_time::DATE AS ds, sum(reading_value) AS consumption, (isodow(ds) > 5)::INT AS weekend,
       (ds IN ('2013-01-01', '2013-03-29', '2013-04-01', '2013-05-06', '2013-05-27', '2013-08-26', '2013-12-25',
               '2013-12-26', '2014-01-01'))::INT AS holiday
FROM readings
WHERE reading_type = 'INT' AND reading_date_time > '2013-01-01' AND reading_date_time <= '2014-01-01'
GROUP BY meter_id, ds
