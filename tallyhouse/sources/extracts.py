"""Raw extract definitions: schemas, entities and business keys."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyhouse.operators.records import get_latest_records

# The ERP sends every value as a string, except boolean flags. These are the flags and the data lake's typed columns.
_BOOLEAN_COLUMNS = (
    "is_active",
    "is_cancelled",
    "is_completely_delivered",
    "is_convertible",
    "is_deleted",
    "is_finally_invoiced",
    "is_firm",
    "is_regular_supplier",
    "payment_is_blocked",
    "purchasing_is_blocked",
)
_COLUMN_TYPES = {
    **dict.fromkeys(_BOOLEAN_COLUMNS, BooleanType()),
    "record_id": LongType(),
    "landed_at": TimestampNTZType(),
    "rate_date": DateType(),
    "exchange_rate": DoubleType(),
    "line_number": IntegerType(),
    "message_id": LongType(),
    "sent_at": TimestampNTZType(),
    "tool_names": ArrayType(StringType()),
}

# Later versions of a record have a higher `record_id`; `landed_at` is when it was first ingested into the data lake.
METADATA_COLUMNS = ("record_id", "landed_at")


def _build_schema(columns: tuple[str, ...]) -> StructType:
    return StructType(
        [StructField(name, _COLUMN_TYPES.get(name, StringType())) for name in columns]
    )


@dataclass(frozen=True)
class Entity:
    """A record type within a raw extract.

    Attributes:
        entity_set: The discriminator value in a multi-entity extract, otherwise None.
        key: The business key columns. The highest-cardinality column comes first to speed up sorting.
        fields: The non-key columns.
        optional_key: The nullable key columns. Rows with a null in any other key column are dropped.
        parent: The parent key columns, for child entities with few rows per parent, such as document lines.
            Rows are repartitioned by these columns, so grouping or joining on them needs no further shuffle.
    """

    entity_set: str | None
    key: tuple[str, ...]
    fields: tuple[str, ...]
    optional_key: tuple[str, ...] = ()
    parent: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """The metadata, key and non-key columns of this entity."""
        return (*METADATA_COLUMNS, *self.key, *self.fields)

    @property
    def schema(self) -> StructType:
        """The declared schema, limited to this entity's columns."""
        return _build_schema(self.columns)

    def has_key(self) -> Column:
        """Return a predicate that is true when all required key columns are non-null."""
        return F.expr(
            " AND ".join(
                f"{name} IS NOT NULL"
                for name in self.key
                if name not in self.optional_key
            )
        )

    def is_version(self) -> Column:
        """Return a predicate matching the rows that `versions` selects."""
        return (
            (F.col("entity_set") == self.entity_set) & self.has_key()
            if self.entity_set
            else self.has_key()
        )

    def versions(self, raw_records: DataFrame) -> DataFrame:
        """Return all extracted versions of this entity's records. Also supports streaming DataFrames."""
        entity_rows = (
            raw_records.filter(f"entity_set = '{self.entity_set}'")
            if self.entity_set
            else raw_records
        )
        return entity_rows.filter(self.has_key())

    def current(self, raw_records: DataFrame) -> DataFrame:
        """Deduplicate this entity's records, keeping the latest version for each key."""
        versions = self.versions(raw_records)
        return get_latest_records(
            versions.repartition(*self.parent) if self.parent else versions, self.key
        )


@dataclass(frozen=True)
class Extract:
    """A raw table definition, including its arrival timestamp column."""

    name: str
    columns: tuple[str, ...]
    entities: tuple[Entity, ...] = ()
    arrival_column: str = "landed_at"

    @classmethod
    def of(cls, name: str, *entities: Entity) -> "Extract":
        """Create an extract containing the given entities."""
        discriminator = ("entity_set",) if len(entities) > 1 else ()
        columns = (
            *METADATA_COLUMNS,
            *discriminator,
            *(column for entity in entities for column in entity.columns),
        )
        return cls(name, tuple(dict.fromkeys(columns)), entities)

    @property
    def is_mixed(self) -> bool:
        """Whether the extract contains multiple entities, distinguished by `entity_set`."""
        return "entity_set" in self.columns

    @property
    def schema(self) -> StructType:
        """The declared schema."""
        return _build_schema(self.columns)


PO_HEADER = Entity(
    None,
    key=("purchase_order",),
    fields=(
        "purchase_order_type",
        "supplier_id",
        "company_code",
        "purchasing_organization",
        "document_currency",
        "payment_terms",
        "incoterms",
        "address_country",
        "creation_date",
        "purchase_order_date",
    ),
)
PO_ITEM = Entity(
    None,
    key=("purchase_order", "purchase_order_item"),
    fields=(
        "material",
        "material_group",
        "plant",
        "storage_location",
        "order_quantity",
        "order_unit",
        "net_price_amount",
        "item_text",
        "is_completely_delivered",
        "is_finally_invoiced",
    ),
)
PO_SCHEDULE_LINE = Entity(
    None,
    key=("purchasing_document", "purchasing_document_item", "schedule_line"),
    optional_key=("purchasing_document_item", "schedule_line"),
    parent=("purchasing_document", "purchasing_document_item"),
    fields=("delivery_date", "order_quantity", "committed_quantity"),
)

SUPPLIER = Entity(
    "supplier",
    key=("supplier_id",),
    fields=(
        "supplier_full_name",
        "supplier_name",
        "corporate_group",
        "vat_registration",
        "tax_number_1",
        "is_deleted",
        "purchasing_is_blocked",
        "payment_is_blocked",
        "creation_date",
    ),
)
SUPPLIER_COMPANY = Entity(
    "company",
    key=("supplier_id", "company_code"),
    optional_key=("company_code",),
    fields=("currency", "payment_terms"),
)
SUPPLIER_PURCHASING_ORG = Entity(
    "purchasing_org",
    key=("supplier_id", "purchasing_organization"),
    optional_key=("purchasing_organization",),
    fields=(
        "currency",
        "payment_terms",
        "incoterms",
        "planned_delivery_days",
        "abc_classification",
    ),
)
SUPPLIER_ADDRESS = Entity(
    "address", key=("supplier_id",), fields=("street_name", "city", "country")
)
VENDOR_MASTER = Entity(
    "vendor_master",
    key=("supplier_id",),
    fields=(
        "vendor_name",
        "city",
        "country",
        "currency",
        "payment_terms",
        "vendor_category",
        "is_active",
    ),
)
VENDOR_CONTRACT = Entity(
    "contract",
    key=("contract_id",),
    fields=("supplier_id", "contract_value", "start_date", "end_date", "category"),
)
INFO_RECORD = Entity(
    "info_record",
    key=("purchasing_info_record",),
    fields=(
        "supplier_id",
        "material",
        "material_group",
        "qty_numerator",
        "qty_denominator",
        "is_regular_supplier",
        "is_deleted",
        "availability_start_date",
        "availability_end_date",
        "creation_date",
    ),
)

MOVEMENT_HEADER = Entity(
    "doc_header",
    key=("material_document", "material_document_year"),
    optional_key=("material_document_year",),
    fields=("posting_date", "document_date", "created_by_user"),
)
MOVEMENT_ITEM = Entity(
    "doc_item",
    key=("material_document", "material_document_year", "material_document_item"),
    optional_key=("material_document_year", "material_document_item"),
    parent=("material_document", "material_document_year"),
    fields=(
        "material",
        "plant",
        "storage_location",
        "base_unit",
        "goods_movement_type",
        "quantity",
        "amount",
        "company_currency",
        "purchase_order",
        "purchase_order_item",
        "manufacturing_order",
        "supplier_id",
        "cost_center",
        "is_cancelled",
    ),
)
STOCK = Entity(
    "stock",
    key=("material", "plant", "storage_location", "batch", "inventory_stock_type"),
    optional_key=("storage_location", "batch", "inventory_stock_type"),
    parent=("material", "plant", "storage_location"),
    fields=("base_unit", "quantity"),
)

INSPECTION_LOT = Entity(
    "lot",
    key=("inspection_lot",),
    fields=(
        "lot_origin",
        "material",
        "plant",
        "supplier_id",
        "purchasing_document",
        "purchasing_document_item",
        "lot_quantity",
        "defective_quantity",
        "scrap_quantity",
        "returned_quantity",
        "created_on",
        "start_date",
        "end_date",
    ),
)
USAGE_DECISION = Entity(
    "decision",
    key=("inspection_lot",),
    fields=("usage_decision_valuation", "quality_score", "decided_on"),
)
INSPECTION_RESULT = Entity(
    "result",
    key=("inspection_lot", "inspection_characteristic"),
    optional_key=("inspection_characteristic",),
    parent=("inspection_lot",),
    fields=("number_of_defects",),
)

PRODUCTION_ORDER = Entity(
    "production",
    key=("manufacturing_order",),
    fields=(
        "material",
        "plant",
        "total_quantity",
        "confirmed_yield_qty",
        "creation_date",
        "planned_start_date",
        "planned_end_date",
        "scheduled_end_date",
        "order_is_created",
        "order_is_released",
        "order_is_partially_delivered",
        "order_is_delivered",
        "order_is_confirmed",
        "order_is_technically_completed",
        "order_is_closed",
        "order_is_deleted",
        "order_is_marked_for_deletion",
    ),
)
PRODUCTION_ITEM = Entity(
    "production_item",
    key=("manufacturing_order", "manufacturing_order_item"),
    optional_key=("manufacturing_order_item",),
    fields=("total_quantity", "goods_receipt_qty", "actual_delivery_date"),
)
PLANNED_ORDER = Entity(
    "planned",
    key=("planned_order", "bom_item"),
    optional_key=("bom_item",),
    fields=(
        "material",
        "plant",
        "total_quantity",
        "goods_receipt_qty",
        "procurement_category",
        "fixed_supplier",
        "is_firm",
        "is_convertible",
        "planned_start_date",
        "planned_end_date",
    ),
)

SALES_HEADER = Entity(
    "header",
    key=("sales_order",),
    fields=(
        "sales_organization",
        "customer_id",
        "transaction_currency",
        "creation_date",
        "requested_delivery_date",
    ),
)
SALES_ITEM = Entity(
    "item",
    key=("sales_order", "sales_order_item"),
    fields=(
        "material",
        "material_group",
        "original_plant",
        "requested_quantity",
        "confirmed_quantity",
        "net_amount",
        "rejection_reason",
    ),
)
SALES_SCHEDULE_LINE = Entity(
    "schedule_line",
    key=("sales_order", "sales_order_item", "schedule_line"),
    optional_key=("sales_order_item", "schedule_line"),
    parent=("sales_order", "sales_order_item"),
    fields=("delivered_quantity", "confirmed_delivery_date"),
)

LEDGER_LINE = Entity(
    None,
    key=("accounting_document", "ledger_gl_line_item", "company_code", "fiscal_year"),
    optional_key=("company_code", "fiscal_year"),
    parent=("accounting_document", "company_code", "fiscal_year"),
    fields=(
        "document_type",
        "fiscal_period",
        "posting_date",
        "document_date",
        "gl_account",
        "cost_center",
        "supplier_id",
        "debit_credit_code",
        "transaction_currency",
        "amount",
        "quantity",
        "purchase_order",
        "purchase_order_item",
        "item_text",
    ),
)

RAW_PO_HEADERS = Extract.of("po_headers", PO_HEADER)
RAW_PO_ITEMS = Extract.of("po_items", PO_ITEM)
RAW_PO_SCHEDULE_LINES = Extract.of("po_schedule_lines", PO_SCHEDULE_LINE)
RAW_VENDORS = Extract.of(
    "vendor_records",
    SUPPLIER,
    SUPPLIER_COMPANY,
    SUPPLIER_PURCHASING_ORG,
    SUPPLIER_ADDRESS,
    VENDOR_MASTER,
    VENDOR_CONTRACT,
    INFO_RECORD,
)
RAW_MATERIALS = Extract.of("material_records", MOVEMENT_HEADER, MOVEMENT_ITEM, STOCK)
RAW_INSPECTIONS = Extract.of(
    "inspection_records", INSPECTION_LOT, USAGE_DECISION, INSPECTION_RESULT
)
RAW_PLANT_ORDERS = Extract.of(
    "plant_orders", PRODUCTION_ORDER, PRODUCTION_ITEM, PLANNED_ORDER
)
RAW_SALES = Extract.of("sales_records", SALES_HEADER, SALES_ITEM, SALES_SCHEDULE_LINE)
RAW_JOURNAL = Extract.of("journal_entries", LEDGER_LINE)
RAW_FX_RATES = Extract(
    "fx_rates",
    (
        *METADATA_COLUMNS,
        "base_currency",
        "target_currency",
        "rate_date",
        "exchange_rate",
    ),
)
RAW_LANDING_LINES = Extract(
    "landing_lines", (*METADATA_COLUMNS, "file_path", "line_number", "line_text")
)
RAW_MESSAGES = Extract(
    "agent_messages",
    (
        "message_id",
        "session_id",
        "user_id",
        "sent_at",
        "message_role",
        "message_text",
        "tool_names",
    ),
    arrival_column="sent_at",
)

WAREHOUSE_EXTRACTS = (
    RAW_PO_HEADERS,
    RAW_PO_ITEMS,
    RAW_PO_SCHEDULE_LINES,
    RAW_VENDORS,
    RAW_MATERIALS,
    RAW_INSPECTIONS,
    RAW_PLANT_ORDERS,
    RAW_SALES,
    RAW_JOURNAL,
    RAW_FX_RATES,
    RAW_LANDING_LINES,
)
ALL_EXTRACTS = (*WAREHOUSE_EXTRACTS, RAW_MESSAGES)
