SELECT year(creation_date)::INTEGER AS order_year, month(creation_date)::INTEGER AS order_month, currency,
    count(DISTINCT sales_order) AS orders, count(*) AS line_items,
    count(*) FILTER (is_active_order) AS active_line_items, exact_sum(item_net_amount) AS total_net_amount,
    avg(fulfillment_rate_pct) AS avg_fulfillment_pct, exact_sum(open_demand_qty) AS total_open_demand
FROM silver_sales_orders GROUP BY ALL
