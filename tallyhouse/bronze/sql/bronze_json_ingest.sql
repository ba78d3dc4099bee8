SELECT file_path, folder, count(*) AS total_lines, count(body) AS good_lines,
    count(*) FILTER (body IS NULL AND trim(line_text, ' ') <> '') AS bad_lines,
    count(*) FILTER (trim(line_text, ' ') = '') AS empty_lines
FROM landed_json_lines
GROUP BY ALL
