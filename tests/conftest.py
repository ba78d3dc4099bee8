"""Fixtures shared by all tests. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.types import DecimalType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.plans.rebuild import warehouse_full_rebuild
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # On small test datasets, the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # Use a zone far from UTC with daylight saving, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    return build_session("local[*]", settings)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_source(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def sample_source(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def built_location(spark, sample_source, tmp_path_factory):
    """Build a complete warehouse from the sample extracts and return its path."""
    location = str(tmp_path_factory.mktemp("warehouse"))
    warehouse_full_rebuild(spark, sample_source, location=location)
    return location


@pytest.fixture(scope="session")
def make(spark, tiny_source):
    """Return a factory for DataFrames with a dataset's schema. Omitted columns default to null."""
    read_dataset = cache(Warehouse(spark, tiny_source).read)

    def make_df(dataset, records=()):
        fields = [
            StructField(field.name, field.dataType)
            for field in read_dataset(dataset).schema
        ]
        decimal_cols = {
            field.name for field in fields if isinstance(field.dataType, DecimalType)
        }
        typed_records = [
            {
                name: (
                    Decimal(str(value))
                    if name in decimal_cols and value is not None
                    else value
                )
                for name, value in record.items()
            }
            for record in records
        ]
        schema = StructType(fields)
        assert all(set(record) <= set(schema.names) for record in typed_records)
        return spark.createDataFrame(
            pa.Table.from_pylist(typed_records, to_arrow_schema(schema)), schema
        )

    return make_df


@pytest.fixture(scope="session")
def rates(spark):
    """Return round exchange rates so that expected values are easy to compute by hand."""
    return spark.sql(
        "SELECT 80D AS inr_per_usd, 0.5D AS eur_per_usd, 4D AS sar_per_usd"
    )
