SELECT DISTINCT record_id, file_path, split_part(file_path, '/', 1) AS folder, line_text,
    CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text::JSON END AS body
FROM landing_lines
WHERE split_part(file_path, '/', 1) <> 'budget'
