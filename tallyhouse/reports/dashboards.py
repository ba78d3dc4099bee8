"""Refresh the dashboards: write each section's datasets and compute its KPIs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import mean, zero_if_null, row_count
from tallyhouse.gold.cycle_time import PO_CYCLE_TIME
from tallyhouse.gold.inventory_health import INVENTORY_HEALTH
from tallyhouse.gold.manufacturing import MANUFACTURING_ANALYTICS
from tallyhouse.gold.spend import SPEND_ANALYTICS, SPEND_PARETO, TOP_TIER
from tallyhouse.operators.frames import union_with_label
from tallyhouse.plans.build import materialize_shared_tables
from tallyhouse.plans.datasets import AS_OF, View
from tallyhouse.plans.threads import run_concurrently
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.reports import plants, spend, stock, vendors

Datasets = Mapping[str, DataFrame]


@dataclass(frozen=True)
class DashboardSection:
    """A dashboard page: its named datasets and the function that computes KPIs from them."""

    datasets: Mapping[str, View]
    headlines: Callable[[Datasets], DataFrame]


def _aggregate_metrics(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute the aggregates and unpivot them into (`metric`, `value`) rows."""
    metrics = df.agg(
        *(expr.cast("double").alias(name) for name, expr in aggregates.items())
    )
    return metrics.unpivot([], None, "metric", "value")


def _spend_kpis(datasets: Datasets) -> DataFrame:
    total = _aggregate_metrics(
        datasets["material_group_spend"],
        total_spend_usd=zero_if_null(F.sum("total_spend_usd")),
    )
    return total.unionByName(
        _aggregate_metrics(datasets["top_vendors"], vendor_count=row_count())
    )


def _pareto_kpis(datasets: Datasets) -> DataFrame:
    return _aggregate_metrics(
        datasets["pareto_curve"],
        top_vendors_80pct=F.count_if(F.col("spend_tier") == TOP_TIER),
    )


def _inventory_kpis(datasets: Datasets) -> DataFrame:
    return _aggregate_metrics(
        datasets["stock_risk"],
        total_materials=row_count(),
        critical_items_count=F.count_if(F.col("stockout_risk") == "CRITICAL"),
        at_risk_items_count=F.count_if(F.col("stockout_risk") == "HIGH"),
    )


def _manufacturing_kpis(datasets: Datasets) -> DataFrame:
    return _aggregate_metrics(
        datasets["production_metrics"],
        avg_production_completion=mean("avg_production_completion"),
        fulfillment_rate=mean("customer_fulfillment_rate"),
    )


def _cycle_time_kpis(datasets: Datasets) -> DataFrame:
    return _aggregate_metrics(
        datasets["cycle_times"],
        avg_cycle_days_overall=mean("avg_po_to_delivery_days"),
        # The input medians are whole or half days, so cardinality is low and an exact median is cheap.
        median_cycle_days_overall=F.median("median_cycle_days"),
    )


SECTIONS = {
    "spend": DashboardSection(
        {
            "top_vendors": View(build=spend.top_vendors, reads=(SPEND_ANALYTICS,)),
            "spend_trend": View(
                build=spend.spend_trend, reads=(SPEND_ANALYTICS, AS_OF)
            ),
            "material_group_spend": View(
                build=spend.material_group_spend, reads=(SPEND_ANALYTICS,)
            ),
            "po_metrics": View(build=spend.po_metrics, reads=(SPEND_ANALYTICS,)),
        },
        _spend_kpis,
    ),
    "vendor_pareto": DashboardSection(
        {
            "pareto_curve": View(build=spend.pareto_curve, reads=(SPEND_PARETO,)),
            "pareto_tiers": View(build=spend.pareto_tiers, reads=(SPEND_PARETO,)),
        },
        _pareto_kpis,
    ),
    "inventory": DashboardSection(
        {"stock_risk": View(build=stock.stock_risk, reads=(INVENTORY_HEALTH,))},
        _inventory_kpis,
    ),
    "manufacturing": DashboardSection(
        {
            "production_metrics": View(
                build=plants.production_metrics, reads=(MANUFACTURING_ANALYTICS,)
            ),
            "overdue_production": View(
                build=plants.overdue_production, reads=(MANUFACTURING_ANALYTICS,)
            ),
        },
        _manufacturing_kpis,
    ),
    "po_cycle": DashboardSection(
        {"cycle_times": View(build=vendors.cycle_times, reads=(PO_CYCLE_TIME,))},
        _cycle_time_kpis,
    ),
}


def select_sections(names: str | None) -> dict[str, DashboardSection]:
    """Return the sections named in a comma-separated list, or all sections if the list is None or empty."""
    selected = [
        name.strip() for name in (names or "").split(",") if name.strip()
    ] or list(SECTIONS)
    if unknown := [name for name in selected if name not in SECTIONS]:
        raise ValueError(
            f"Unknown dashboard sections {unknown}; choose from {list(SECTIONS)}."
        )
    return {name: SECTIONS[name] for name in selected}


def dashboard_refresh(
    spark: SparkSession, source_dir: str, *, sections: str | None = None, **options
) -> DataFrame:
    """Write the datasets of the selected dashboard sections and return their KPIs.

    Existing marts are read without being rebuilt. Missing tables are computed once, and only if a
    selected section depends on them.
    """
    selected = select_sections(sections)
    views = {
        name: view
        for section in selected.values()
        for name, view in section.datasets.items()
    }
    warehouse = Warehouse(spark, source_dir, **options)
    materialize_shared_tables(warehouse, views.values())

    def write_dataset(name: str) -> DataFrame:
        return warehouse.storage("dashboards", name).replace(
            warehouse.read(views[name])
        )

    datasets = dict(
        zip(views, run_concurrently(spark, write_dataset, views), strict=True)
    )
    return union_with_label(
        "section",
        {name: section.headlines(datasets) for name, section in selected.items()},
    )
