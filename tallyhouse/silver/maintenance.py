"""Silver-layer transformations for plant maintenance notifications, orders and components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import year_and_month
from tallyhouse.functions.labels import decode, first_match
from tallyhouse.functions.measures import mean, row_count
from tallyhouse.functions.parsing import erp_date, is_true, number
from tallyhouse.operators.frames import alias_columns
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.records import get_latest_records
from tallyhouse.plans.datasets import NumericFields, Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources import feeds

# The ERP's priority codes.
_PRIORITY_LEVELS = {"1": "VERY HIGH", "2": "HIGH", "3": "MEDIUM", "4": "LOW"}
# Maps each order status to its token in the system status text, latest lifecycle stage first.
_STATUS_TOKENS = {
    "CLOSED": "CLSD",
    "TECO": "TECO",
    "CONFIRMED": "CNF",
    "RELEASED": "REL",
    "CREATED": "CRTD",
}
_COMPONENT_NUMERIC_COLUMNS = (
    "MaintOrdOpCompRequiredQuantity",
    "MaintOrderOpComponentPrice",
)


def _get_latest_valid_records(
    records: DataFrame, id_col: str, *extra_key_cols: str
) -> DataFrame:
    """Return the latest record per key, dropping rows where `id_col` is null."""
    valid_records = records.filter(F.col(id_col).isNotNull())
    return get_latest_records(valid_records, [id_col, *extra_key_cols])


def conform_notifications(records: DataFrame) -> DataFrame:
    """Return one row per non-deleted maintenance notification, with priority, downtime and resolution time."""
    notifications = _get_latest_valid_records(records, "MaintenanceNotification")
    creation_date = erp_date("NotificationCreationDate")
    completion_date = erp_date("NotificationCompletionDate")
    fallback_priority = F.coalesce("MaintPriorityDesc", F.lit("UNCLASSIFIED"))
    return notifications.filter(~is_true("IsDeleted")).select(
        *alias_columns(
            notification_number="MaintenanceNotification",
            technical_object="TechnicalObject",
            plant="MaintenancePlant",
            notification_text="NotificationText",
            is_object_down="MaintenanceObjectIsDown",
            downtime_duration=number("MaintObjectDowntimeDuration"),
            downtime_unit="MaintObjDowntimeDurationUnit",
            creation_date=creation_date,
            completion_date=completion_date,
            resolution_days=F.datediff(completion_date, creation_date),
            is_completed=completion_date.isNotNull(),
            priority_level=decode(
                "MaintPriority", _PRIORITY_LEVELS, otherwise=fallback_priority
            ),
            priority_code="MaintPriority",
            priority_description="MaintPriorityDesc",
        ),
        *year_and_month(creation_date, "creation"),
    )


def summarise_notifications(notifications: DataFrame) -> DataFrame:
    """Return one row of control totals: records, completions, downtime events and average resolution days."""
    return notifications.agg(
        *alias_columns(
            records=row_count(),
            technical_objects=F.count_distinct("technical_object"),
            plants=F.count_distinct("plant"),
            completed=F.count_if("is_completed"),
            downtime_events=F.count_if("is_object_down"),
            avg_downtime=mean("downtime_duration"),
            avg_resolution_days=mean("resolution_days"),
        )
    )


def conform_maintenance_orders(records: DataFrame) -> DataFrame:
    """Return one row per maintenance order. The status falls back to the raw status text if no token matches."""
    status_text = F.col("SystemStatusText")
    status_rules = [
        (status, status_text.contains(token))
        for status, token in _STATUS_TOKENS.items()
    ]
    start_date = erp_date("ScheduledBasicStartDate")
    end_date = erp_date("ScheduledBasicEndDate")
    creation_date = erp_date("MaintOrderCreationDateTime")
    return _get_latest_valid_records(records, "MaintenanceOrder").select(
        *alias_columns(
            order_number="MaintenanceOrder",
            notification_number="MaintenanceNotification",
            equipment="Equipment",
            plant="MaintenancePlant",
            system_status=status_text,
            order_status=first_match(
                status_rules, F.coalesce(status_text, F.lit("UNKNOWN"))
            ),
            scheduled_start_date=start_date,
            scheduled_end_date=end_date,
            creation_date=creation_date,
            planned_duration_days=F.datediff(end_date, start_date),
        ),
        *year_and_month(creation_date, "creation"),
    )


def summarise_maintenance_orders(orders: DataFrame) -> DataFrame:
    """Aggregate order counts, equipment counts and average planned duration by status and plant."""
    return orders.groupBy("order_status", "plant").agg(
        *alias_columns(
            orders=row_count(),
            equipment_count=F.count_distinct("equipment"),
            years_covered=F.count_distinct("creation_year"),
            avg_planned_duration_days=mean("planned_duration_days"),
        )
    )


def conform_maintenance_components(
    records: DataFrame, maintenance_orders: DataFrame
) -> DataFrame:
    """Return one row per maintenance operation component, enriched with its order's plant and status if known."""
    key_cols = {
        "order_number": "MaintenanceOrder",
        "operation": "MaintenanceOrderOperation",
        "component": "MaintenanceOrderComponent",
    }
    latest_records = _get_latest_valid_records(records, *key_cols.values())
    components = latest_records.filter(~is_true("IsMarkedForDeletion")).select(
        *alias_columns(
            **key_cols,
            material_number="Material",
            vendor_id="Supplier",
            required_qty=number("MaintOrdOpCompRequiredQuantity"),
            component_price=number("MaintOrderOpComponentPrice"),
        )
    )
    orders = maintenance_orders.select(
        "order_number", "plant", "equipment", "order_status"
    )
    return lookup_join(components, orders, ["order_number"])


MAINTENANCE_NOTIFICATIONS = Table(
    layer="silver",
    name="maintenance_notifications",
    build=conform_notifications,
    reads=(feeds.NOTIFICATION_FEED,),
    validate=summarise_notifications,
    numbers=(NumericFields(feeds.NOTIFICATION_FEED, ("MaintObjectDowntimeDuration",)),),
    source_system="ERP",
    stored_only=(
        "priority_code",
        "priority_description",
        "creation_year",
        "creation_month",
    ),
)
MAINTENANCE_ORDERS = Table(
    layer="silver",
    name="maintenance_orders",
    build=conform_maintenance_orders,
    reads=(feeds.MAINTENANCE_ORDER_FEED,),
    validate=summarise_maintenance_orders,
    source_system="ERP",
    stored_only=("creation_year", "creation_month"),
)
MAINTENANCE_COMPONENTS = Table(
    layer="silver",
    name="maintenance_components",
    build=conform_maintenance_components,
    reads=(feeds.MAINTENANCE_COMPONENT_FEED, MAINTENANCE_ORDERS),
    numbers=(
        NumericFields(feeds.MAINTENANCE_COMPONENT_FEED, _COMPONENT_NUMERIC_COLUMNS),
    ),
    source_system="ERP",
)


def silver_maintenance_notifications(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Rebuild the maintenance notifications table, with priority, downtime and resolution time."""
    return Warehouse(spark, source_dir, **options).refresh(MAINTENANCE_NOTIFICATIONS)


def silver_maintenance_orders(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Rebuild the maintenance orders table, deriving the order status from the system status text."""
    return Warehouse(spark, source_dir, **options).refresh(MAINTENANCE_ORDERS)


def silver_maintenance_components(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Rebuild the table of components required by maintenance operations."""
    return Warehouse(spark, source_dir, **options).refresh(MAINTENANCE_COMPONENTS)


def maintenance_notification_totals(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return control totals for maintenance notifications."""
    return Warehouse(spark, source_dir, **options).report(
        summarise_notifications, MAINTENANCE_NOTIFICATIONS
    )


def maintenance_status_summary(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return maintenance order counts, equipment counts and average planned duration by status and plant."""
    return Warehouse(spark, source_dir, **options).report(
        summarise_maintenance_orders, MAINTENANCE_ORDERS
    )
