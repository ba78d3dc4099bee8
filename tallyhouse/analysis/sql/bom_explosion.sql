WITH RECURSIVE uses AS MATERIALIZED (
    SELECT DISTINCT made.material_number AS parent, issued.material_number AS child
    FROM silver_material_documents issued JOIN silver_production_orders made USING (production_order)
    WHERE movement_type = '261' AND parent <> '' AND child <> ''
), reach (root, node, depth) USING KEY (root, node) AS (
    SELECT parent, child, 1 FROM uses
    UNION ALL
    SELECT DISTINCT step.root, child, step.depth + 1
    FROM reach step JOIN uses ON parent = step.node
    ANTI JOIN recurring.reach known ON known.root = step.root AND known.node = child
)
SELECT root AS material_number, node AS component_number, depth, node NOT IN (SELECT parent FROM uses) AS is_leaf
FROM reach
