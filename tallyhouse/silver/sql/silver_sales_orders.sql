WITH head AS (
    SELECT DISTINCT ON (sales_order) sales_order, sales_organization AS sales_org, customer_id,
        transaction_currency AS currency, as_erp_date(creation_date) AS creation_date,
        as_erp_date(requested_delivery_date) AS requested_delivery_date
    FROM sales_records WHERE entity_set = 'header' AND sales_order IS NOT NULL ORDER BY record_id DESC
), item AS (
    SELECT DISTINCT ON (sales_order, sales_order_item) sales_order, sales_order_item,
        material AS material_number, material_group, original_plant AS plant,
        as_number(requested_quantity) AS requested_qty, as_number(confirmed_quantity) AS confirmed_qty,
        as_number(net_amount) AS item_net_amount, coalesce(rejection_reason, '') = '' AS is_active_order,
        exact(requested_qty - coalesce(confirmed_qty, 0))::DOUBLE AS open_demand_qty,
        if(requested_qty > 0, 100 * confirmed_qty / requested_qty, 0) AS fulfillment_rate_pct
    FROM sales_records WHERE entity_set = 'item' AND sales_order_item IS NOT NULL ORDER BY record_id DESC
), line AS (
    SELECT DISTINCT ON (sales_order, sales_order_item, schedule_line) *
    FROM sales_records WHERE entity_set = 'schedule_line' ORDER BY record_id DESC
), shipped AS (
    SELECT sales_order, sales_order_item, exact_sum(as_number(delivered_quantity)) AS delivered_qty,
        min(as_erp_date(confirmed_delivery_date)) AS promised
    FROM line GROUP BY ALL
)
SELECT sales_order, sales_order_item, head.* EXCLUDE (sales_order), material_number, material_group, plant,
    requested_qty, confirmed_qty, item_net_amount, delivered_qty,
    (promised - requested_delivery_date)::INTEGER AS delivery_date_variance_days, is_active_order,
    open_demand_qty, fulfillment_rate_pct
FROM head LEFT JOIN item USING (sales_order) LEFT JOIN shipped USING (sales_order, sales_order_item)
