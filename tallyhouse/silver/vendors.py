"""Silver datasets for vendors, contracts and purchasing info records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.labels import decode
from tallyhouse.functions.measures import mean, row_count
from tallyhouse.functions.parsing import (
    erp_date,
    is_true,
    iso_date,
    number,
    whole_number,
)
from tallyhouse.operators.frames import alias_columns
from tallyhouse.plans.datasets import AS_OF, NumericFields, Table, View
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources import extracts

# Entities that describe a vendor. Each has `supplier_id` as its first key column.
_VENDOR_ENTITIES = (
    extracts.SUPPLIER,
    extracts.VENDOR_MASTER,
    extracts.SUPPLIER_ADDRESS,
    extracts.SUPPLIER_COMPANY,
    extracts.SUPPLIER_PURCHASING_ORG,
)


def conform_contracts(vendor_records: DataFrame) -> DataFrame:
    """Return one row per contract, with its vendor, value and validity period."""
    return extracts.VENDOR_CONTRACT.current(vendor_records).select(
        "contract_id",
        "category",
        *alias_columns(
            vendor_id="supplier_id",
            contract_value=number("contract_value"),
            start_date=iso_date("start_date"),
            end_date=iso_date("end_date"),
        ),
    )


def _aggregate_vendor_contracts(contracts: DataFrame) -> DataFrame:
    return contracts.groupBy("vendor_id").agg(
        *alias_columns(
            contract_count=row_count(),
            total_contract_value=F.sum("contract_value"),
            earliest_contract_start=F.min("start_date"),
            latest_contract_end=F.max("end_date"),
            contract_categories=F.count_distinct("category"),
        )
    )


def _pivot_vendor_entities(vendor_records: DataFrame) -> DataFrame:
    """Pivot to one row per vendor, with one struct column per entity, named after its entity set.

    If a vendor has several company or purchasing organisation records, keep the latest version of the one with
    the lowest code. This single aggregation replaces five deduplications and four joins.
    """
    entity_set = F.col("entity_set")
    secondary_key = decode(
        entity_set,
        {
            entity.entity_set: F.col(entity.key[-1])
            for entity in _VENDOR_ENTITIES
            if entity.optional_key
        },
    )
    precedence = F.struct(
        *alias_columns(code=secondary_key, age=F.bitwise_not("record_id"))
    )
    entity_aggs = {
        entity.entity_set: F.min_by(
            F.struct(*entity.key[1:], *entity.fields),
            F.when(entity_set == entity.entity_set, precedence),
        )
        for entity in _VENDOR_ENTITIES
    }
    entity_rows = vendor_records.filter(
        entity_set.isin(*entity_aggs) & F.col("supplier_id").isNotNull()
    )
    return entity_rows.groupBy(F.col("supplier_id").alias("vendor_id")).agg(
        *alias_columns(**entity_aggs)
    )


def conform_vendors(vendor_records: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return one row per vendor found in the ERP or the relational vendor master.

    The ERP takes precedence for names and addresses, the vendor master for commercial terms and the active flag.
    """
    is_known_vendor = F.col("supplier").isNotNull() | F.col("vendor_master").isNotNull()
    commercial_sources = ("vendor_master", "company", "purchasing_org")
    vendors = (
        _pivot_vendor_entities(vendor_records)
        .filter(is_known_vendor)
        .select(
            "vendor_id",
            *alias_columns(
                vendor_name=F.coalesce(
                    "supplier.supplier_full_name",
                    "supplier.supplier_name",
                    "vendor_master.vendor_name",
                ),
                city=F.coalesce("address.city", "vendor_master.city"),
                country=F.coalesce("address.country", "vendor_master.country"),
                payment_terms=F.coalesce(
                    *(f"{source}.payment_terms" for source in commercial_sources)
                ),
                currency=F.coalesce(
                    *(f"{source}.currency" for source in commercial_sources)
                ),
                company_code="company.company_code",
                purchasing_org="purchasing_org.purchasing_organization",
                planned_delivery_days=whole_number(
                    "purchasing_org.planned_delivery_days"
                ),
                abc_classification="purchasing_org.abc_classification",
                vendor_category="vendor_master.vendor_category",
                is_active=F.coalesce(
                    "vendor_master.is_active", ~is_true("supplier.is_deleted")
                ),
                purchasing_blocked=is_true("supplier.purchasing_is_blocked"),
                payment_blocked=is_true("supplier.payment_is_blocked"),
                street="address.street_name",
                incoterms="purchasing_org.incoterms",
                corporate_group="supplier.corporate_group",
                vat_number="supplier.vat_registration",
                tax_number_1="supplier.tax_number_1",
                is_deleted=is_true("supplier.is_deleted"),
                erp_creation_date=erp_date("supplier.creation_date"),
            ),
        )
    )
    return vendors.join(_aggregate_vendor_contracts(contracts), "vendor_id", "left")


def summarise_vendors(vendors: DataFrame) -> DataFrame:
    """Return one row of control totals: vendors (all, active, blocked, contracted), countries and mean lead time."""
    return vendors.agg(
        *alias_columns(
            vendors=row_count(),
            countries=F.count_distinct("country"),
            categories=F.count_distinct("vendor_category"),
            active_vendors=F.count_if("is_active"),
            blocked_vendors=F.count_if("purchasing_blocked"),
            vendors_with_contracts=F.count("contract_count"),
            total_contract_value=F.sum("total_contract_value"),
            avg_lead_time_days=mean("planned_delivery_days"),
        )
    )


def conform_info_records(vendor_records: DataFrame, as_of: date) -> DataFrame:
    """Return one row per non-deleted purchasing info record, flagged active unless it expired before `as_of`."""
    available_until = erp_date("availability_end_date")
    return (
        extracts.INFO_RECORD.current(vendor_records)
        .filter(~is_true("is_deleted"))
        .select(
            *alias_columns(
                info_record="purchasing_info_record",
                vendor_id="supplier_id",
                material_number="material",
            ),
            "material_group",
            "is_regular_supplier",
            *alias_columns(
                qty_numerator=number("qty_numerator"),
                qty_denominator=number("qty_denominator"),
                availability_start=erp_date("availability_start_date"),
                availability_end=available_until,
                creation_date=erp_date("creation_date"),
                is_active=~is_true(available_until < as_of),
            ),
        )
    )


def summarise_info_records(info_records: DataFrame) -> DataFrame:
    """Return one row of control totals: records (all, regular supplier, active), materials and vendors."""
    return info_records.agg(
        *alias_columns(
            records=row_count(),
            materials=F.count_distinct("material_number"),
            material_groups=F.count_distinct("material_group"),
            vendors=F.count_distinct("vendor_id"),
            regular_supplier_records=F.count_if("is_regular_supplier"),
            active_records=F.count_if("is_active"),
        )
    )


CONTRACTS = View(build=conform_contracts, reads=(extracts.RAW_VENDORS,))
VENDORS = Table(
    layer="silver",
    name="vendors",
    build=conform_vendors,
    reads=(extracts.RAW_VENDORS, CONTRACTS),
    validate=summarise_vendors,
    numbers=(NumericFields(extracts.RAW_VENDORS, ("contract_value",)),),
    source_system="ERP+VENDOR_MASTER",
    stored_only=(
        "street",
        "incoterms",
        "corporate_group",
        "vat_number",
        "tax_number_1",
        "is_deleted",
        "erp_creation_date",
    ),
)
INFO_RECORDS = Table(
    layer="silver",
    name="info_records",
    build=conform_info_records,
    reads=(extracts.RAW_VENDORS, AS_OF),
    validate=summarise_info_records,
    numbers=(
        NumericFields(extracts.RAW_VENDORS, ("qty_numerator", "qty_denominator")),
    ),
    source_system="ERP",
)


def silver_vendors(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Rebuild the vendors table from ERP suppliers, the relational vendor master, addresses and contracts."""
    return Warehouse(spark, source_dir, **options).refresh(VENDORS)


def silver_info_records(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Rebuild the purchasing info records table, flagging the records that are still active."""
    return Warehouse(spark, source_dir, **options).refresh(INFO_RECORDS)


def vendor_base_totals(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return control totals for the merged vendors table."""
    return Warehouse(spark, source_dir, **options).report(summarise_vendors, VENDORS)


def info_record_totals(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return control totals for purchasing info records."""
    return Warehouse(spark, source_dir, **options).report(
        summarise_info_records, INFO_RECORDS
    )
