WITH split AS (
    SELECT *, list_transform(string_split(line, if(feed = 'export', ';', ',')), lambda f: trim(f, ' ')) AS fields
    FROM feed_lines
), named AS (
    SELECT feed, file_id, line AS header, lower(unnest(fields)) AS column_name, generate_subscripts(fields, 1) AS place
    FROM split
    WHERE line_no = 1
), first_named AS (
    SELECT feed, file_id, header, column_name, min(place) AS place FROM named WHERE column_name <> '' GROUP BY ALL
), cells AS (
    SELECT feed, file_id, column_name, CASE WHEN line <> header THEN coalesce(fields[place], '') END AS value,
           regexp_full_match(value, '-?[0-9]+([.][0-9]+)?') AS is_number
    FROM first_named JOIN split USING (feed, file_id)
)
SELECT feed, column_name, count(DISTINCT file_id) AS n_files, count(*) FILTER (value = '') AS n_empty,
       count(*) FILTER (is_number) AS n_numbers, count(*) FILTER (value <> '' AND NOT is_number) AS n_texts,
       CASE WHEN n_numbers = 0 THEN 'string' WHEN n_texts > 0 THEN 'mixed'
            WHEN bool_or(is_number AND contains(value, '.')) THEN 'double' ELSE 'bigint' END AS inferred_type
FROM cells
GROUP BY feed, column_name
