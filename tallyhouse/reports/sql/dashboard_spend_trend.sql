SELECT year(spend_month)::INTEGER AS spend_year, month(spend_month)::INTEGER AS spend_month_num,
    strftime(spend_month, '%b') AS month_name, exact_sum(total_spend_usd) AS total_spend_usd,
    sum(po_count)::BIGINT AS po_count, avg(on_time_delivery_pct) AS avg_on_time_pct,
    year(spend_month) = 2026 AS is_current_year
FROM gold_spend_analytics mart WHERE mart.total_spend_usd > 0 GROUP BY spend_month
