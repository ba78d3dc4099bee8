SELECT 'silver_purchase_orders' AS table_name, 1 AS built_in_run, count(*) AS row_count,
    count(DISTINCT vendor_id) AS vendor_count
FROM silver_purchase_orders
UNION ALL SELECT 'silver_vendors', 1, count(*), count(DISTINCT vendor_id) FROM silver_vendors
UNION ALL SELECT 'gold_spend_analytics', 2, count(*), count(DISTINCT vendor_id) FROM gold_spend_analytics
UNION ALL SELECT 'gold_spend_pareto', 2, count(*), count(DISTINCT vendor_id) FROM gold_spend_pareto
