"""Utilities for operator code that runs in Python workers on the executors."""

import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.llm.corpus import valid_utf8_text

_ARCHIVE_NAME = "tallyhouse-modules.zip"


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors as a zip archive so they can import it without installing it."""
    sc = spark.sparkContext
    if any(name.endswith(_ARCHIVE_NAME) for name in sc.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    archive_path = Path(SparkFiles.getRootDirectory(), "outgoing", _ARCHIVE_NAME)
    archive_path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(archive_path, "w") as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    sc.addPyFile(str(archive_path))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices. A slice may exceed `target_size` by less than the size of its last item."""
    start_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    bounds = [
        *np.flatnonzero(np.diff(start_offsets // target_size, prepend=-1)).tolist(),
        len(sizes),
    ]
    return map(slice, bounds, bounds[1:])


def chunk_texts(
    texts: pa.Array, target_bytes: int, max_rows: int | None = None
) -> Iterator[slice]:
    """Group whole texts into slices of about `target_bytes` bytes to bound memory usage per batch."""
    return chunk_by_size(
        np.maximum(
            pc.binary_length(texts).to_numpy(),
            target_bytes // (max_rows or target_bytes),
        ),
        target_bytes,
    )


def apply_text_udf(
    spark: SparkSession, func: Callable[[str], Any], return_type: str
) -> Column:
    """Return a column that applies `func` to each document's full text using an Arrow UDF."""
    distribute_library(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    return F.arrow_udf(apply, spark_type)(valid_utf8_text())
