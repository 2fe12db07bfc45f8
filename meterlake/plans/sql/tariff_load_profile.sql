WITH split AS (
    SELECT file_id, line_no, list_transform(string_split(line, ','), lambda field: trim(field, ' ')) AS f
    FROM feed_lines
    WHERE feed = 'household'
), reads AS (
    SELECT *, try_cast(f[3][:19] AS TIMESTAMP) AS t
    FROM split
    WHERE file_id IN (SELECT file_id FROM split WHERE line_no = 1 AND lower(f[2]) = 'stdortou')
      AND line_no > 1 AND f[1] <> '' AND regexp_full_match(f[4], '-?[0-9]+([.][0-9]+)?')
      AND regexp_full_match(f[3][:19], '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AND year(t) > 0
)
SELECT f[2] AS tariff, coalesce(f[6], '') AS segment_group, (hour(t) * 2 + minute(t) // 30)::INT AS slot,
       count(*) AS n_reads, count(DISTINCT f[1]) AS n_homes, avg(f[4]::DOUBLE) AS mean_kwh
FROM reads
GROUP BY ALL
