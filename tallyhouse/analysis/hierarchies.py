"""Hierarchies inferred from the source records: vendor families and bills of material."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import row_count
from tallyhouse.functions.parsing import is_filled
from tallyhouse.gold.spend import SPEND_ANALYTICS
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.graph import connected_components, shortest_paths
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver.movements import (
    MATERIAL_DOCUMENTS,
    PRODUCTION_ISSUE,
    has_movement_type,
)
from tallyhouse.silver.production import PRODUCTION_ORDERS
from tallyhouse.sources.extracts import RAW_VENDORS, SUPPLIER

# Suppliers are related if they match on any of these columns, ignoring case and surrounding spaces.
_VENDOR_MATCH_COLUMNS = ["vat_registration", "tax_number_1", "corporate_group"]


def group_vendor_families(vendor_records: DataFrame) -> DataFrame:
    """Return each ERP supplier with its family id (the family's lowest vendor id) and family size.

    To avoid pairwise edges, a supplier is linked only to the lowest vendor id sharing each of its match keys.
    """
    suppliers = SUPPLIER.current(vendor_records).withColumnRenamed(
        "supplier_id", "vendor_id"
    )
    match_keys = (
        suppliers.unpivot("vendor_id", _VENDOR_MATCH_COLUMNS, "attribute", "value")
        .withColumn("value", F.upper(F.trim("value")))
        .filter(is_filled("value"))
    )
    min_vendor_ids = match_keys.groupBy("attribute", "value").agg(
        F.min("vendor_id").alias("target")
    )
    edges = lookup_join(
        match_keys, min_vendor_ids, ["attribute", "value"]
    ).withColumnRenamed("vendor_id", "source")

    members = connected_components(edges).select(
        *alias_columns(vendor_id="node", family_id="component")
    )
    family_sizes = members.groupBy("family_id").agg(
        (row_count() + 1).alias("family_size")
    )
    all_vendors = suppliers.select("vendor_id").join(members, "vendor_id", "left")
    all_vendors = all_vendors.withColumn(
        "family_id", F.coalesce("family_id", "vendor_id")
    )
    return lookup_join(all_vendors, family_sizes, ["family_id"]).select(
        "vendor_id",
        "family_id",
        F.coalesce("family_size", F.lit(1)).alias("family_size"),
    )


def spend_per_family(vendor_records: DataFrame, spend: DataFrame) -> DataFrame:
    """Aggregate the spend mart by vendor family. A vendor missing from the ERP forms its own family."""
    vendor_spend = spend.groupBy("vendor_id").agg(
        *alias_columns(usd=F.sum("total_spend_usd"), items=F.sum("line_item_count"))
    )
    member_spend = vendor_spend.join(
        group_vendor_families(vendor_records), "vendor_id", "left"
    )
    return member_spend.groupBy(
        F.coalesce("family_id", "vendor_id").alias("family_id")
    ).agg(
        *alias_columns(
            vendors_ordered_from=row_count(),
            line_items=F.sum("items"),
            total_spend_usd=F.sum("usd"),
            largest_vendor_spend_usd=F.max("usd"),
        )
    )


def explode_bills_of_material(
    movements: DataFrame, production_orders: DataFrame
) -> DataFrame:
    """Return each produced material's components at all levels, with minimum depth and a leaf (purchased) flag."""
    goods_issues = movements.filter(
        has_movement_type(PRODUCTION_ISSUE) & is_filled("material_number")
    )
    components = goods_issues.select(
        "production_order", F.col("material_number").alias("target")
    )
    orders_with_material = production_orders.filter(is_filled("material_number"))
    products = orders_with_material.select(
        "production_order", F.col("material_number").alias("source")
    )

    paths = shortest_paths(
        lookup_join(components, products, ["production_order"], "inner")
    )
    assemblies = (
        paths.filter(F.col("depth") == 1)
        .select(*alias_columns(target="source", is_made=F.lit(True)))
        .distinct()
    )
    return lookup_join(paths, assemblies, ["target"]).select(
        *alias_columns(
            material_number="source",
            component_number="target",
            depth="depth",
            is_leaf=F.col("is_made").isNull(),
        )
    )


def vendor_families(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Group suppliers that share a VAT number, tax number or corporate group, directly or transitively."""
    return Warehouse(spark, source_dir, **options).report(
        group_vendor_families, RAW_VENDORS
    )


def vendor_family_spend(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report spend per vendor family to show bargaining power that is not visible in per-vendor totals."""
    return Warehouse(spark, source_dir, **options).report(
        spend_per_family, RAW_VENDORS, SPEND_ANALYTICS
    )


def bom_explosion(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Explode each produced material into all its components, based on actual production consumption."""
    warehouse = Warehouse(spark, source_dir, **options)
    return warehouse.report(
        explode_bills_of_material, MATERIAL_DOCUMENTS, PRODUCTION_ORDERS
    )
