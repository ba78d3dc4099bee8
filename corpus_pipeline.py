"""Build training shards from raw documents: toxicity filtering, deduplication, decontamination, mixing and sharding.

Each stage consumes the full output of the previous stage and preserves its columns; the last adds `shard` and
`slot`. Null text is treated as empty, a null source is its own source, and empty input yields empty output. Duplicate
input rows are deduplicated to a single row; copies created by source mixing are sharded together.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.mixing import mix_sources, cyclic_weights
from tallyhouse.llm.queries import (
    NUM_SHARDS,
    SOURCE_WEIGHTS,
    read_table,
    toxicity_model,
)
from tallyhouse.llm.sharding import assign_shards, range_partition_by_slot
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.session import build_session
from tallyhouse.sources.files import Folder, Scratch, materialize
from tallyhouse.sources.versions import TableVersion, VersionedTable


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in `sf_dir`. Without labels, keep all."""
    return drop_toxic(docs, toxicity_model(docs, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each cluster linked by a SimHash Hamming distance of at most 2."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def without_contaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample (up to three copies) or downsample documents so each source's word share matches its weight."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS))


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a slot in one of eight shards of roughly equal byte size."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("decontamination", without_contaminated),
    ("source_mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def build(
    spark: SparkSession, sf_dir: str, location: str, resume: bool = False
) -> dict[str, TableVersion]:
    """Like `run`, but persist each stage's output under `location` and return the table versions by stage name.

    The final output is partitioned by shard and sorted by slot. Outputs are committed only once fully written and
    are never overwritten. With `resume`, a stage is skipped if its stored output was built from the previous stage's
    current version; the source files are assumed to be unchanged.
    """
    docs = read_table(spark, sf_dir, "documents")
    input_path = Folder(spark, sf_dir).path
    versions = {}
    for name, stage in STAGES:
        table = VersionedTable(spark, f"{location}/{name}")
        version = table.latest() if resume else None
        if version is None or version.notes["origin"] != input_path:
            df = stage(spark, docs, sf_dir)
            staged = (
                table.stage(range_partition_by_slot(df), ["shard"])
                if stage is sharded
                else table.stage(df)
            )
            table.commit(staged, origin=input_path)
            version = table.latest()
        docs, input_path, versions[name] = (
            version.read(spark),
            Folder(spark, version.path).path,
            version,
        )
    return versions


def main(argv: Sequence[str] | None = None) -> None:
    """Build the shards from the command line and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "--source",
        required=True,
        help="the folder with documents, labels and benchmark",
    )
    parser.add_argument(
        "--location", required=True, help="where the stages' results are stored"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that the last run finished",
    )
    parser.add_argument(
        "--master", help="the Spark master, when not run by spark-submit"
    )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    for name, version in build(spark, args.source, args.location, args.resume).items():
        print(f"{name}: {version.read(spark).count()} rows in {version.path}")


if __name__ == "__main__":
    main()
