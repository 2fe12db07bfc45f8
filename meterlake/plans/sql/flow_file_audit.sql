WITH split AS (
    SELECT file_id, min(file_id) OVER (PARTITION BY content) AS original, string_split_regex(content, '\r?\n') AS parts,
           if(parts[-1] = '', parts[:len(parts) - 1], parts) AS lines
    FROM flow_files
), typed AS (
    SELECT *, string_split(upper(lines[1]), '|') AS header,
           CASE WHEN header[2] LIKE 'D0275%' OR header[3] LIKE 'D0275%' THEN 'D0275'
                WHEN header[2] LIKE 'D0010%' OR header[3] LIKE 'D0010%' THEN 'D0010' END AS flow,
           CASE flow WHEN 'D0275' THEN ['25B', '26B', '27B'] WHEN 'D0010' THEN ['026', '028', '029'] ELSE [] END AS known,
           list_transform(lines[2:len(lines) - 1], lambda line: split_part(line, '|', 1)) AS codes
    FROM split
)
SELECT file_id, flow, len(codes) AS n_body, len(list_filter(codes, lambda code: code = known[3])) AS n_readings,
       len(list_filter(codes, lambda code: NOT list_contains(known, code))) AS n_unknown,
       coalesce(split_part(lines[-1], '|', 1) = 'ZPT', false) AS has_trailer, nullif(original, file_id) AS copy_of
FROM typed
