WITH newest AS (
    SELECT body ->> 'MaintenanceOrder' AS order_number, body ->> 'MaintenanceOrderOperation' AS operation,
        body ->> 'MaintenanceOrderComponent' AS component, arg_max(body, record_id) AS need
    FROM landed_json_lines WHERE folder = 'maint_component' AND order_number IS NOT NULL GROUP BY ALL
)
SELECT order_number, operation, component, need ->> 'Material' AS material_number,
    need ->> 'Supplier' AS vendor_id, as_number(need ->> 'MaintOrdOpCompRequiredQuantity') AS required_qty,
    as_number(need ->> 'MaintOrderOpComponentPrice') AS component_price, plant, equipment, order_status
FROM newest LEFT JOIN silver_maintenance_orders USING (order_number)
WHERE as_flag(json_extract(need, 'IsMarkedForDeletion')) IS NOT TRUE
