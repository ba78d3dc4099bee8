WITH item AS (
    SELECT *, net_amount / usd_rate(currency) AS usd FROM silver_purchase_orders
    WHERE vendor_id <> '' AND material_number <> '' AND order_qty > 0 AND net_price > 0
), offer AS (
    SELECT material_number, vendor_id, exact_sum(order_qty) AS qty, sum(usd) AS paid, paid / qty AS price
    FROM item WHERE usd IS NOT NULL GROUP BY 1, 2
)
SELECT material_number, count(*) AS vendor_count, exact_sum(qty) AS total_qty, sum(paid) AS spend_usd,
    first(vendor_id ORDER BY round(exact(price), 6), vendor_id) AS best_vendor_id,
    first(price ORDER BY round(exact(price), 6), vendor_id) AS best_price_usd,
    total_qty * best_price_usd AS spend_at_best_price_usd
FROM offer GROUP BY material_number HAVING vendor_count >= 2
