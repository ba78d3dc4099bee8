SELECT year(creation_date)::INTEGER AS order_year, month(creation_date)::INTEGER AS order_month, material_group,
    sales_org, plant, currency, count(DISTINCT sales_order) AS order_count, count(*) AS line_items,
    exact_sum(requested_qty) AS total_requested_qty, exact_sum(confirmed_qty) AS total_confirmed_qty,
    exact_sum(item_net_amount) AS total_net_amount, exact_sum(open_demand_qty) AS total_open_demand,
    avg(fulfillment_rate_pct) AS avg_fulfillment_pct
FROM silver_sales_orders WHERE is_active_order GROUP BY ALL
