"""Test table storage: full overwrites, batch upserts, the catalog and scratch space."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallyhouse.sources import catalog
from tallyhouse.sources.files import ProgressLog, Scratch, new_scratch_path
from tallyhouse.sources.versions import VersionedTable
from tallyhouse.streaming.upserts import UpsertTable, to_signed_changes
from tests.support import get_executed_plan, rows


def test_replace_overwrites_table_and_preserves_existing_snapshots(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    previous_df = table.replace(spark.range(3))
    table.replace(spark.range(1), reason="shorter")
    assert (previous_df.count(), table.read().count(), table.latest().notes) == (
        3,
        1,
        {"reason": "shorter"},
    )


def test_failed_and_uncommitted_writes_are_invisible(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            spark.range(9).select(
                F.when(F.col("id") < 8, F.col("id")).otherwise(
                    F.raise_error("disk on fire")
                )
            )
        )
    staged = table.stage(spark.range(5))
    assert table.read().count() == 2
    table.commit(staged)
    assert table.read().count() == 5


def test_progress_log_persists_across_instances(spark, tmp_path):
    assert [
        ProgressLog(spark, str(tmp_path)).append(step=step) for step in "aé" * 9
    ] == list(range(1, 19))
    log = ProgressLog(spark, str(tmp_path))
    assert (len(log), log.entry(2)) == (18, {"step": "é"})


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_requires_shared_checkpoint_dir_on_a_cluster():
    assert new_scratch_path(
        make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    ).startswith("hdfs:///shared/t")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_cluster_session({}))


def test_catalog_points_to_new_versions_without_deleting_data(spark, tmp_path):
    catalog.create_schema(
        spark, "storage_test", str(tmp_path / "it's here"), "A schema's comment"
    )
    table = VersionedTable(spark, str(tmp_path / "numbers"))
    for df in (
        spark.range(1),
        spark.range(2),
        spark.range(3).withColumn("more", F.lit(1)),
    ):
        table.replace(df)
        catalog.set_table_location(
            spark, "storage_test.numbers", table.latest().path, df.schema
        )
        assert rows(spark.table("storage_test.numbers")) == rows(df)
    assert all(
        Path(urlparse(version.path).path).is_dir() for version in table.history()
    )

    spark.range(1).write.saveAsTable("storage_test.managed")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.set_table_location(
            spark, "storage_test.managed", table.latest().path, spark.range(1).schema
        )
    assert catalog.list_table_names(spark, "storage_test") == ["managed", "numbers"]


def test_table_listing_tolerates_concurrent_temp_view_changes(spark, tmp_path):
    def create_and_drop_views():
        for _ in range(100):
            spark.range(1).createOrReplaceTempView("fleeting")
            spark.catalog.dropTempView("fleeting")

    catalog.create_schema(spark, "listing_test", str(tmp_path), "")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(create_and_drop_views)
        while not future.done():
            assert catalog.list_table_names(spark, "listing_test") == []
    future.result()


def test_compaction_preserves_upserts_deletes_and_history(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], merge_width=2)
    batches = [
        [("a", 1), (None, 1)],
        [("a", 2), ("b", 2)],
        [(None, None)],
        [("b", None)],
        [(None, 5)],
        [("a", None)],
    ]
    expected_states = [{}]
    for batch_id, changes in enumerate(batches):
        table.upsert(
            spark.createDataFrame(changes, "key string, value int"),
            batch_id,
            removed=F.col("value").isNull(),
        )
        expected_states.append(
            {
                key: value
                for key, value in (expected_states[-1] | dict(changes)).items()
                if value
            }
        )
        assert dict(rows(table.read())) == expected_states[-1]
    assert dict(rows(table.read(before=2))) == expected_states[2]
    assert rows(
        table.read(matching=spark.createDataFrame([(None,)], "key string"))
    ) == [(None, 5)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


def test_add_is_idempotent_on_batch_replay(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], merge_width=2)
    amounts_df = spark.createDataFrame(
        [("a", 1, 10), ("a", 1, 5), ("b", 1, 7)], "key string, lines int, total int"
    )
    for batch_id in (0, 0, 1, 1):
        table.add(amounts_df, batch_id, count="lines")
    table.add(
        spark.createDataFrame([("b", -2, -14)], amounts_df.schema), 2, count="lines"
    )
    assert rows(table.read()) == [("a", 4, 30)]
    with pytest.raises(ValueError, match="progress lost"):
        table.add(amounts_df, 0, count="lines")


def test_lookup_key_range_is_pushed_down_to_scan(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    table.upsert(
        spark.createDataFrame([(key,) for key in (None, "", *"abcde")], "key string"), 0
    )
    matched_df = table.read(
        matching=spark.createDataFrame([("",), ("b",), ("d",), ("d",)], "key string")
    )
    assert rows(matched_df) == [("",), ("b",), ("d",)]
    assert "And(GreaterThanOrEqual(key,b),LessThanOrEqual(key,d))" in get_executed_plan(
        matched_df
    )


@pytest.mark.parametrize(("size", "is_broadcast"), [(10, True), (150_000, False)])
def test_lookup_keys_are_broadcast_only_for_small_batches(
    spark, tmp_path, size, is_broadcast
):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    table.upsert(
        spark.createDataFrame([("3",), ("7",), ("7a",), (None,)], "key string"), 0
    )
    matched_df = table.read(
        matching=spark.range(size).selectExpr("string(nullif(id, 0)) AS key")
    )
    assert rows(matched_df) == [(None,), ("3",), ("7",)]
    assert ("Broadcast" in get_executed_plan(matched_df)) == is_broadcast


def test_only_newer_versions_are_upserted(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    schema = "key string, record_id int"
    table.keep_newest(spark.createDataFrame([("a", 5), ("b", 6), (None, 7)], schema), 0)
    changes = table.keep_newest(
        spark.createDataFrame(
            [("a", 4), ("b", 6), (None, 8), (None, 9), ("c", 1)], schema
        ),
        1,
    )
    assert rows(to_signed_changes(changes)) == [(1, 1), (7, -1), (9, 1)]
    assert rows(table.read()) == [(None, 9), ("a", 5), ("b", 6), ("c", 1)]


def test_read_partition_scans_only_the_requested_partition(spark, tmp_path):
    df = spark.range(100).select(
        "id", F.when(F.col("id") < 2, "few").otherwise("many").alias("kind")
    )
    version = VersionedTable(spark, str(tmp_path)).stage(df, partition_by=["kind"])
    partition_df = version.read_partition(spark, "kind", "few")
    assert rows(partition_df) == [(0,), (1,)]
    assert all("kind=few" in file for file in partition_df.inputFiles())
    assert rows(version.read_partition(spark, "kind", "none")) == []


def test_scratch_data_is_deleted_on_context_exit(spark):
    with Scratch(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
    assert not Path(urlparse(scratch.path).path).exists()
