"""Batch and streaming readers for the raw extracts in a source folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import catalog
from tallyhouse.sources.extracts import Extract
from tallyhouse.sources.files import Folder

# Reader options for each supported extract format. JSON files may be nested in subfolders at any
# depth. Parquet and ORC may be partitioned instead, for example by `entity_set`.
READ_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"recursiveFileLookup": "true"},
}


class SourceFolder:
    """A folder with one file or subfolder per extract, named like `po_items.parquet` or `po_items.json`."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        if file_format not in READ_OPTIONS:
            raise ValueError(
                f"Extracts can be {', '.join(READ_OPTIONS)}, but not {file_format}."
            )
        self.path = Folder(spark, str(path)).path
        self._spark = spark
        self._format = file_format
        self._options = READ_OPTIONS[file_format]

    def path_of(self, extract: Extract) -> str:
        """Return the path of an extract."""
        return f"{self.path}/{extract.name}.{self._format}"

    def has(self, extract: Extract) -> bool:
        """Return whether the extract exists."""
        return Folder(self._spark, self.path_of(extract)).has("")

    def read(self, extract: Extract) -> DataFrame:
        """Read an extract with its declared schema."""
        return self._spark.read.load(
            self.path_of(extract), self._format, extract.schema, **self._options
        )

    def read_as_stored(self, extract: Extract) -> DataFrame:
        """Read an extract with the schema inferred from its files, for data profiling jobs."""
        return self._spark.read.load(
            self.path_of(extract), self._format, **self._options
        )

    def stream(self, extract: Extract, max_batch_bytes: int) -> DataFrame:
        """Read an extract as a file stream with its declared schema."""
        reader = self._spark.readStream.options(
            **self._options, maxBytesPerTrigger=max_batch_bytes
        )
        return reader.load(self.path_of(extract), self._format, extract.schema)

    def register(
        self, extract: Extract, schema_name: str, *, as_stored: bool = False
    ) -> None:
        """Register an extract as a catalog table with its declared schema, or the inferred one if `as_stored`."""
        table_schema = (
            self.read_as_stored(extract).schema if as_stored else extract.schema
        )
        table_name = f"{schema_name}.{extract.name}"
        catalog.register_table(
            self._spark,
            table_name,
            self.path_of(extract),
            table_schema,
            self._format,
            **self._options,
        )
