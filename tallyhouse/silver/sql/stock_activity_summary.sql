SELECT stock_activity_status, stockout_risk, count(*) AS positions,
    exact_sum(current_stock_qty) AS total_stock_qty, sum(stock_value_usd) AS total_stock_value_usd,
    avg(days_since_last_movement) AS avg_days_since_movement, avg(stock_turnover_ratio) AS avg_turnover_ratio
FROM valued_stock GROUP BY ALL
