"""Audits of the raw extracts, to run before they are conformed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import zero_if_null, row_count, sum_where
from tallyhouse.operators.frames import alias_columns, union_all, union_with_label
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources import extracts
from tallyhouse.sources.extracts import Entity

_AUDITED_EXTRACTS = (
    extracts.RAW_PO_HEADERS,
    extracts.RAW_PO_ITEMS,
    extracts.RAW_PO_SCHEDULE_LINES,
    extracts.RAW_JOURNAL,
)
# The entity sets that enrich an ERP supplier record.
_VENDOR_SOURCES = ("address", "company", "purchasing_org", "vendor_master", "contract")


def audit_keys(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return a one-row summary that counts every raw row as duplicate, missing a key, superseded or current.

    `late_stale_keys` counts the keys where an older version arrived after the current one. Deduplicating
    by arrival order would keep the wrong version for those keys.
    """
    key_stats = raw_df.groupBy(*entity.key).agg(
        *alias_columns(
            rows=row_count(),
            versions=F.count_distinct("record_id"),
            ends_stale=F.max("landed_at") > F.max_by("landed_at", "record_id"),
        )
    )
    num_rows = F.col("rows")
    num_versions = F.col("versions")
    has_key = entity.has_key()
    return key_stats.agg(
        *alias_columns(
            total_rows=zero_if_null(F.sum(num_rows)),
            repeated_rows=zero_if_null(F.sum(num_rows - num_versions)),
            keyless_rows=sum_where(~has_key, num_versions),
            superseded_rows=sum_where(has_key, num_versions - 1),
            current_records=F.count_if(has_key),
            late_stale_keys=F.count_if(has_key & F.col("ends_stale")),
        )
    )


def measure_vendor_coverage(vendor_records: DataFrame) -> DataFrame:
    """Count matched and unmatched ERP suppliers, and orphan IDs with no ERP supplier, per vendor data source.

    Only a contract can change its supplier between versions, so only contracts need deduplicating.
    """
    entity = F.col("entity_set")
    records = union_all(
        [
            vendor_records.filter(entity != "contract"),
            extracts.VENDOR_CONTRACT.current(vendor_records),
        ]
    )
    source_flags = (
        records.filter(F.col("supplier_id").isNotNull())
        .groupBy("supplier_id")
        .agg(
            *(
                F.bool_or(entity == source).alias(source)
                for source in ("supplier", *_VENDOR_SOURCES)
            )
        )
    )
    is_supplier = F.col("supplier")
    coverage = [
        F.struct(
            *alias_columns(
                source_name=F.lit(source),
                suppliers=F.count_if(is_supplier),
                matched_suppliers=F.count_if(is_supplier & F.col(source)),
                unmatched_suppliers=F.count_if(is_supplier & ~F.col(source)),
                orphan_ids=F.count_if(~is_supplier & F.col(source)),
            )
        )
        for source in _VENDOR_SOURCES
    ]
    return source_flags.agg(F.array(*coverage).alias("sources")).select(
        F.inline("sources")
    )


def raw_key_audit(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Count the duplicate, missing-key, superseded and current rows in each of the main raw extracts."""
    warehouse = Warehouse(spark, source_dir, **options)
    audits = {
        extract.name: audit_keys(warehouse.read(extract), *extract.entities)
        for extract in _AUDITED_EXTRACTS
    }
    return union_with_label("table_name", audits)


def vendor_source_coverage(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Count the ERP suppliers that have an address, company data, purchasing data, a master record or a contract."""
    return Warehouse(spark, source_dir, **options).report(
        measure_vendor_coverage, extracts.RAW_VENDORS
    )
