WITH terms AS (
    SELECT supplier_id AS vendor_id, as_iso_date(start_date) AS begins,
        coalesce(as_iso_date(end_date), DATE '9999-12-31') AS ends
    FROM current_vendor_records WHERE entity_set = 'contract' AND begins <= ends
), cover AS (
    SELECT vendor_id, if(bool_or(DATE '2026-07-01' BETWEEN begins AND ends), min(last_day), NULL) AS covered_until
    FROM (
        SELECT *, if(ends >= '2026-07-01' AND NOT EXISTS (
            SELECT 1 FROM terms other
            WHERE other.vendor_id = own.vendor_id AND own.ends + 1 BETWEEN other.begins AND other.ends
        ), ends, NULL) AS last_day
        FROM terms own
    ) GROUP BY ALL
), recent AS (
    SELECT vendor_id, exact_sum(total_spend_usd) AS usd FROM gold_spend_analytics
    WHERE spend_month BETWEEN '2025-07-01' AND '2026-06-30' GROUP BY ALL
), judged AS (
    SELECT vendor_id, vendor_name, vendor_score, vendor_tier, covered_until,
        CASE WHEN covered_until IS NULL THEN 'UNCOVERED' WHEN covered_until <= '2026-09-29' THEN 'EXPIRING'
            ELSE 'COVERED' END AS renewal_status,
        coalesce(usd, 0) AS recent_spend_usd
    FROM gold_vendor_scorecard JOIN cover USING (vendor_id) LEFT JOIN recent USING (vendor_id)
)
SELECT *, if(renewal_status = 'COVERED', NULL, row_number() OVER (
    PARTITION BY renewal_status = 'COVERED' ORDER BY recent_spend_usd DESC, vendor_id)) AS renewal_rank
FROM judged
