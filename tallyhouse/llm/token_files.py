"""Write and read a corpus as Huffman-coded token ids, sorted by `doc_id`.

A token directory has three tables. Parquet is only the container format, so any file system Spark supports works.

- `code`: each token `id` in the corpus and its code length in `bits`, which fully defines the canonical code.
- `blocks`: one sorted file per partition (`part`). Each row is an independently decodable block of whole documents:
  `doc_ids`, `lengths`, the encoded `payload`, its `checkpoints`, and its token offset in the partition (`before`).
- `parts`: the global token offset (`start`) of each partition. Written last, it is also the completion marker.

Texts are tokenized once, before any shuffle. Token ids are counted over the whole corpus and shuffled once.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    columns_to_numpy,
    from_binary_array,
    lengths_to_offsets,
    to_list_array,
)
from tallyhouse.llm.corpus import valid_utf8_text
from tallyhouse.llm.huffman import MAX_CODE_BITS, CanonicalCode, code_lengths
from tallyhouse.llm.tokenizing import encoder_for
from tallyhouse.llm.workers import distribute_library, chunk_texts
from tallyhouse.operators.frames import alias_columns
from tallyhouse.sources.files import Scratch

TOKENS_PER_BLOCK = 1 << 18

_TOKENIZE_CHUNK_BYTES = 1 << 21
_CODE_SCHEMA = "id long, bits long"
_BLOCK_SCHEMA = "part int, before long, doc_ids array<long>, lengths array<long>, checkpoints array<long>, payload binary"
_PARTITION_OFFSET_SCHEMA = "part int, start long"
# Blocks are large and already compressed. Small row groups keep memory usage low for writers and readers.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_token_id: int,
    block_ids: int = TOKENS_PER_BLOCK,
    max_code_bits: int = MAX_CODE_BITS,
) -> None:
    """Tokenize each document, append `eos_token_id`, and write the result to a new token directory.

    Empty or null text yields only the EOS token. Null `doc_id`s sort last. Duplicate ids and duplicate rows are
    all written, in an order that depends only on their tokens. Empty input produces an empty dataset.

    Args:
        tokenizer_file: Path to a `tokenizers` JSON file on the driver.
        block_ids: Approximate number of tokens per block. Documents are never split across blocks.
    """
    spark = docs_df.sparkSession
    distribute_library(spark)
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    encoder = encoder_for(tokenizer_json)
    if not 0 <= eos_token_id < encoder.id_count:
        raise ValueError(f"The end id {eos_token_id} is not an id of the tokenizer.")
    token_dtype = np.dtype(encoder.typecode)
    with Scratch(spark) as scratch:
        tokenized_df = scratch.keep(
            _tokenize(
                docs_df, tokenizer_json, np.array([eos_token_id], token_dtype).tobytes()
            ),
            "zstd",
        )
        bit_lengths = code_lengths(
            _count_token_frequencies(tokenized_df, token_dtype, encoder.id_count),
            max_code_bits,
        )
        (used_ids,) = np.nonzero(bit_lengths)
        code_df = spark.createDataFrame(
            pa.table({"id": used_ids, "bits": bit_lengths[used_ids].astype(np.int64)})
        )
        code_df.coalesce(1).write.parquet(f"{path}/code")
        blocks_df = _encode_blocks(
            tokenized_df, token_dtype, CanonicalCode(bit_lengths), block_ids
        )
        blocks_df.write.options(**_BLOCK_FILE_OPTIONS).parquet(f"{path}/blocks")
    _compute_partition_offsets(
        spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")
    ).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, global `start` offset, `n_tokens`, and `ids` as little-endian uint32 bytes."""
    distribute_library(spark)
    used_ids, bit_lengths = columns_to_numpy(
        spark.read.schema(_CODE_SCHEMA).parquet(f"{path}/code").toArrow(), "id", "bits"
    )
    code = CanonicalCode(np.bincount(used_ids, weights=bit_lengths).astype(np.uint8))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (_decode_block(block, code) for block in batch.to_struct_array())

    offsets_df = spark.read.schema(_PARTITION_OFFSET_SCHEMA).parquet(f"{path}/parts")
    blocks_df = (
        spark.read.schema(_BLOCK_SCHEMA)
        .parquet(f"{path}/blocks")
        .join(F.broadcast(offsets_df), "part")
    )
    return blocks_df.mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _decode_block(block: pa.StructScalar, code: CanonicalCode) -> pa.RecordBatch:
    lengths = block["lengths"].values.to_numpy()
    offsets = lengths_to_offsets(lengths)
    token_ids = code.decode(
        block["payload"].as_py(), block["checkpoints"].values.to_numpy(), offsets[-1]
    )
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(token_ids.astype("<u4")),
    ]
    return pa.record_batch(
        {
            "doc_id": block["doc_ids"].values,
            "start": offsets[:-1] + block["start"].as_py() + block["before"].as_py(),
            "n_tokens": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )


def _tokenize(docs_df: DataFrame, tokenizer_json: str, eos_bytes: bytes) -> DataFrame:
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_broadcast.value)
        for batch in batches:
            for chunk in chunk_texts(batch["text"], _TOKENIZE_CHUNK_BYTES):
                token_ids = pc.binary_join_element_wise(
                    encoder(batch["text"][chunk]), eos_bytes, b""
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][chunk], "ids": token_ids}
                )

    texts_df = docs_df.select(
        *alias_columns(
            doc_id=F.col("doc_id").cast("long"), text=valid_utf8_text().cast("binary")
        )
    )
    return texts_df.mapInArrow(
        tokenize_partition, "doc_id long, ids binary"
    ).withColumn("serial", F.monotonically_increasing_id())


def _count_token_frequencies(
    tokenized_df: DataFrame, token_dtype: np.dtype, vocab_size: int
) -> np.ndarray:
    """Count the occurrences of each token id. Each task pre-aggregates and emits at most one row per id."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in chunk_texts(batch["ids"], _TOKENIZE_CHUNK_BYTES):
                counts += np.bincount(
                    from_binary_array(batch["ids"][chunk])[0].view(token_dtype),
                    minlength=vocab_size,
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = tokenized_df.select("ids").mapInArrow(
        count_tokens, "id long, count long"
    )
    token_ids, counts = columns_to_numpy(
        partial_counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow(),
        "id",
        "count",
    )
    frequencies = np.zeros(vocab_size, np.int64)
    frequencies[token_ids] = counts
    return frequencies


def _encode_blocks(
    tokenized_df: DataFrame, token_dtype: np.dtype, code: CanonicalCode, block_ids: int
) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in batches:
            for chunk in chunk_texts(batch["ids"], block_ids * token_dtype.itemsize):
                token_bytes, byte_lengths = from_binary_array(batch["ids"][chunk])
                payload, checkpoints = code.encode(token_bytes.view(token_dtype))
                lengths = byte_lengths // token_dtype.itemsize
                list_values = {
                    "doc_ids": batch["doc_id"][chunk],
                    "lengths": lengths,
                    "checkpoints": checkpoints,
                }
                columns = {
                    name: to_list_array(values, [len(values)])
                    for name, values in list_values.items()
                }
                yield pa.record_batch(
                    {
                        "part": batch["part"][:1],
                        "before": [token_offset],
                        **columns,
                        "payload": [payload],
                    }
                )
                token_offset += int(lengths.sum())

    # `serial` is only in the sort key so that heavily duplicated rows can be split across partitions.
    sort_keys = [F.asc_nulls_last("doc_id"), "tie", "serial"]
    sorted_df = (
        tokenized_df.withColumn("tie", F.xxhash64("ids"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return sorted_df.select(
        "doc_id", "ids", F.spark_partition_id().alias("part")
    ).mapInArrow(encode_partition, _BLOCK_SCHEMA)


def _compute_partition_offsets(blocks_df: DataFrame) -> DataFrame:
    """Compute each partition's starting token offset. The global window only has one row per shuffle partition."""
    block_token_count = F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    partition_counts_df = blocks_df.groupBy("part").agg(
        F.sum(block_token_count).alias("ids")
    )
    return partition_counts_df.select(
        "part",
        (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("start"),
    )
