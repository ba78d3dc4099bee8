WITH counted AS (
    SELECT 'po_items' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM po_items) ON COLUMNS(*))
    UNION ALL
    SELECT 'vendor_records', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM vendor_records) ON COLUMNS(*))
    UNION ALL
    SELECT 'journal_entries', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM journal_entries) ON COLUMNS(*))
), profiled AS (
    SELECT table_name, name AS column_name, value[1] AS total_rows, value[2] AS non_null_count,
        value[3] AS unique_count,
        ((20000 * non_null_count + total_rows) // nullif(2 * total_rows, 0) * 0.01)::DECIMAL(5, 2)
            AS percent_populated
    FROM counted
)
SELECT profiled.*,
    CASE WHEN percent_populated > 80 THEN 'Good' WHEN percent_populated >= 20 THEN 'Fair'
        WHEN percent_populated < 20 THEN 'Sparse' END AS recommendation,
    row_number() OVER (PARTITION BY table_name ORDER BY percent_populated DESC, ordinal_position)::INTEGER
        AS populated_rank
FROM profiled JOIN information_schema.columns USING (table_name, column_name)
