WITH split AS (
    SELECT DISTINCT record_id, file_path, line_number,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS cells
    FROM landing_lines
    WHERE split_part(file_path, '/', 1) = 'budget' AND line_number <> 1 AND trim(line_text, ' ') <> ''
), unquoted AS (
    SELECT *, CASE WHEN len(cells) = 9 AND NOT regexp_full_match(cells[9], '"([^"]|"")*') THEN
        [nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '') FOR cell IN cells] END AS f
    FROM split
)
SELECT record_id, file_path, line_number, f IS NOT NULL AS is_good, f[1] AS cost_center,
    f[2] AS cost_center_name, f[3] AS gl_account, f[4] AS gl_description, f[5] AS fiscal_period,
    f[6] AS budget_amount, f[7] AS currency, f[8] AS plant, f[9] AS company_code
FROM unquoted
