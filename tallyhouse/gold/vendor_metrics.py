"""Per-vendor delivery, quality and sourcing metrics that feed the scorecard."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.currency import to_usd_rounded
from tallyhouse.functions.labels import highest_priority_label
from tallyhouse.functions.measures import (
    count_distinct_non_empty,
    mean,
    zero_if_null,
    percent,
    row_count,
)
from tallyhouse.functions.parsing import is_filled, null_if_blank
from tallyhouse.operators.frames import alias_columns
from tallyhouse.plans.datasets import View
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.silver.finance import USD_RATES
from tallyhouse.silver.inspections import (
    INSPECTION_LOTS,
    QUALITY_GRADES,
    acceptance_rate,
)
from tallyhouse.silver.logistics import LOGISTICS_RATES
from tallyhouse.silver.production import PLANNED_ORDERS
from tallyhouse.silver.purchasing import PURCHASE_ORDERS
from tallyhouse.silver.vendors import INFO_RECORDS, VENDORS

_FREIGHT_METRICS = (
    "cheapest_shipping_usd",
    "avg_shipping_rate_usd",
    "logistics_fastest_days",
    "avg_logistics_days",
)
_SOURCING_TOTALS = (
    "carrier_options",
    "guaranteed_services",
    "info_records_count",
    "materials_with_price_records",
    "regular_supplier_records",
    "assigned_planned_orders",
    "total_planned_qty",
)
SOURCING_COLUMNS = (*_FREIGHT_METRICS, *_SOURCING_TOTALS)


def measure_deliveries(orders: DataFrame, usd_rates: DataFrame) -> DataFrame:
    """Compute order volume, delivery days, and receipt, invoicing and overdue rates per vendor.

    The receipt and invoicing rates divide items by the order count and may exceed 100. A vendor's total spend is
    converted using its alphabetically last currency, whereas the spend mart converts each currency separately.
    """
    # Items can be skewed by vendor, so shuffle by order and let each task partially aggregate.
    row_number = F.row_number().over(
        Window.partitionBy("po_number", "vendor_id").orderBy("po_number")
    )
    order_count = F.count(F.when(F.col("place_in_order") == 1, F.col("po_number")))
    metrics = (
        orders.withColumn("place_in_order", row_number)
        .groupBy("vendor_id")
        .agg(
            *alias_columns(
                total_pos=order_count,
                total_line_items=row_count(),
                plants_supplied=F.size(F.collect_set(null_if_blank("plant"))).cast(
                    "long"
                ),
                avg_delivery_days=mean("po_to_scheduled_days"),
                median_delivery_days=F.median("po_to_scheduled_days"),
                on_time_delivery_pct=percent(
                    F.count_if("is_fully_received"), order_count
                ),
                invoice_accuracy_pct=percent(
                    F.count_if("is_fully_invoiced"), order_count
                ),
                overdue_rate_pct=percent(
                    F.count_if(F.col("delivery_status") == "OVERDUE"), row_count()
                ),
                spend=zero_if_null(F.sum("net_amount")),
                currency=F.max("currency"),
            )
        )
    )
    return metrics.withColumn(
        "total_spend_usd", to_usd_rounded("spend", "currency", usd_rates)
    ).drop("spend", "currency")


def measure_vendor_quality(lots: DataFrame) -> DataFrame:
    """Compute defect, scrap, return and acceptance rates per vendor."""
    grade = F.col("quality_grade")
    return (
        lots.filter(F.col("vendor_id").isNotNull())
        .groupBy("vendor_id")
        .agg(
            *alias_columns(
                total_inspection_lots=row_count(),
                avg_defect_rate_pct=mean("defect_rate_pct"),
                avg_scrap_rate_pct=mean("scrap_rate_pct"),
                avg_return_rate_pct=mean("return_rate_pct"),
                avg_quality_score=mean("quality_score"),
                lot_acceptance_rate_pct=acceptance_rate(),
                excellent_lots=F.count_if(grade == "EXCELLENT"),
                poor_lots=F.count_if(grade == "POOR"),
                best_quality_grade=highest_priority_label(grade, QUALITY_GRADES),
            )
        )
    )


def with_sourcing(
    vendors: DataFrame,
    freight_rates: DataFrame,
    info_records: DataFrame,
    planned_orders: DataFrame,
) -> DataFrame:
    """Enrich vendors with metrics on freight options, offered materials and assigned planned orders."""
    freight_metrics = freight_rates.groupBy("vendor_id").agg(
        *alias_columns(
            cheapest_shipping_usd=F.min("rate_usd"),
            avg_shipping_rate_usd=mean("rate_usd"),
            logistics_fastest_days=F.min("est_delivery_days"),
            avg_logistics_days=mean("est_delivery_days"),
            carrier_options=count_distinct_non_empty("carrier"),
            guaranteed_services=F.count_if("delivery_guaranteed"),
        )
    )
    info_record_metrics = info_records.groupBy("vendor_id").agg(
        *alias_columns(
            info_records_count=row_count(),
            materials_with_price_records=count_distinct_non_empty("material_number"),
            regular_supplier_records=F.count_if("is_regular_supplier"),
        )
    )
    assigned_orders = planned_orders.filter(is_filled("fixed_supplier"))
    planned_order_metrics = assigned_orders.groupBy(
        F.col("fixed_supplier").alias("vendor_id")
    ).agg(
        *alias_columns(
            assigned_planned_orders=F.count_distinct("planned_order"),
            total_planned_qty=F.sum("total_quantity"),
        )
    )
    return (
        vendors.join(freight_metrics, "vendor_id", "left")
        .join(info_record_metrics, "vendor_id", "left")
        .join(planned_order_metrics, "vendor_id", "left")
        .fillna(0, subset=_SOURCING_TOTALS)
    )


VENDOR_DELIVERIES = View(build=measure_deliveries, reads=(PURCHASE_ORDERS, USD_RATES))
VENDOR_QUALITY = View(build=measure_vendor_quality, reads=(INSPECTION_LOTS,))
SOURCED_VENDORS = View(
    build=with_sourcing, reads=(VENDORS, LOGISTICS_RATES, INFO_RECORDS, PLANNED_ORDERS)
)


def vendor_delivery_metrics(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return each vendor's order volume, delivery days, and receipt, invoicing and overdue rates."""
    return Warehouse(spark, source_dir, **options).result(VENDOR_DELIVERIES)


def vendor_quality_metrics(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return each vendor's defect, scrap, return and acceptance rates."""
    return Warehouse(spark, source_dir, **options).result(VENDOR_QUALITY)


def vendor_sourcing_metrics(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return each vendor's metrics on freight options, offered materials and assigned planned orders."""
    return (
        Warehouse(spark, source_dir, **options)
        .result(SOURCED_VENDORS)
        .select("vendor_id", *SOURCING_COLUMNS)
    )
