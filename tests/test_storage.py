"""Tests that warehouse writes are atomic and that scratch data is written to the shared folder."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tillhouse.storage.folders import Folder
from tillhouse.storage.ranges import RANGE_PARTITIONS_CONF, RangePartitionedTable
from tillhouse.storage.scratch import materialize, get_shared_folder
from tillhouse.storage.tables import Tables
from tillhouse.storage.warehouse import Warehouse


def test_table_can_be_replaced_from_its_own_data(spark, warehouse):
    original_df = warehouse.replace("numbers", spark.range(3))
    warehouse.replace(
        "numbers",
        warehouse["numbers"].select((F.col("id") * 2).alias("double")),
        reason="doubling",
    )

    reopened = Warehouse(spark, warehouse.root)
    assert reopened.names() == ["numbers"]
    assert reopened["numbers"].columns == ["double"]
    assert reopened.notes("numbers")["reason"] == "doubling"
    assert_same_rows(reopened["numbers"], [(0,), (2,), (4,)])
    assert_same_rows(original_df, [(0,), (1,), (2,)])


@pytest.mark.parametrize("write", [Warehouse.replace, Warehouse.append])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    warehouse.replace("numbers", spark.range(2))
    failing_df = spark.range(100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(SparkRuntimeException):
        write(warehouse, "numbers", failing_df)
    assert_same_rows(warehouse["numbers"], [(0,), (1,)])


def test_append_preserves_existing_files(spark, warehouse):
    warehouse.replace("numbers", spark.range(9))
    existing_files = set(warehouse.replace("numbers", spark.range(1)).inputFiles())
    warehouse.append("numbers", spark.range(1, 2))
    warehouse.append("numbers", spark.range(2, 3).withColumn("late", F.lit(True)))

    assert_same_rows(warehouse["numbers"], [(0, None), (1, None), (2, True)])
    assert existing_files < set(warehouse["numbers"].inputFiles())
    assert [Path(path).name[:9] for path in warehouse.superseded("numbers")] == [
        "v00000001"
    ]


def test_compaction_preserves_rows_and_metadata(spark, warehouse):
    for batch_id in range(3):
        warehouse.append("numbers", spark.range(batch_id, batch_id + 1), batch=batch_id)
    warehouse.compact("numbers")
    assert_same_rows(warehouse["numbers"], [(0,), (1,), (2,)])
    assert (warehouse.notes("numbers"), len(warehouse.superseded("numbers"))) == (
        {"batch": 2},
        3,
    )


def test_replace_partitions_overwrites_only_listed_partitions(spark, warehouse):
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))

    def make_df(text, months):
        return spark.createDataFrame(
            [(text, month) for month in months], "text string, month date"
        )

    warehouse.replace(
        "notes", make_df("old", [january, february, march, None]), partition_by="month"
    )
    warehouse.replace_partitions(
        "notes",
        make_df("new", [january, march, None]),
        "month",
        [january, february, None],
    )
    warehouse.replace_partitions(
        "notes", make_df("newer", [january]), "month", [january]
    )
    assert_same_rows(
        warehouse["notes"], [("newer", january), ("old", march), ("new", None)]
    )


def test_base_tables_are_read_in_place_and_never_modified(shop, table):
    warehouse = shop(coupons=[(1, 10)])
    assert "coupons" not in warehouse
    warehouse.append("coupons", table("coupons", [(2, 20)]))
    assert_same_rows(warehouse["coupons"], [(1, 10), (2, 20)])
    assert_same_rows(warehouse.base["coupons"], [(1, 10)])


def test_warehouse_can_be_read_as_data_folder(spark, warehouse, table):
    warehouse.replace(
        "coupons", table("coupons", [(1, 10)]).withColumn("note", F.lit("x"))
    )
    assert Tables(spark, warehouse.root).names() == ["coupons"]
    assert_same_rows(Tables(spark, warehouse.root)["coupons"], [(1, 10)])
    assert_same_rows(
        Tables(spark, warehouse.root, all_columns=True)["coupons"], [(1, 10, "x")]
    )


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(KeyError, match="no table coupons"):
        warehouse["coupons"]


def test_scratch_tables_are_written_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_append_after_3000_versions_avoids_listing_and_checks_few_markers(
    spark, warehouse, monkeypatch
):
    warehouse.append("numbers", spark.range(1))
    versions_dir = Path(warehouse.root, "numbers", "_versions")
    for version in range(2, 3001):
        (versions_dir / f"{version:08d}.json").write_text(
            (versions_dir / "00000001.json").read_text()
        )
    checked_names = set()
    original_holds = Folder.holds
    monkeypatch.setattr(
        Folder,
        "holds",
        lambda folder, name: checked_names.add(name) or original_holds(folder, name),
    )
    monkeypatch.delattr(Folder, "names")

    warehouse.append("numbers", spark.range(1, 2))
    assert_same_rows(warehouse["numbers"], [(0,), (1,)])
    assert (versions_dir / "00003001.json").exists() and len(checked_names) < 30


def test_conflicting_concurrent_write_is_rejected(spark, warehouse):
    stale_draft = warehouse.draft("numbers", spark.range(1))
    warehouse.replace("numbers", spark.range(2))
    with pytest.raises(RuntimeError, match="another job"):
        warehouse.publish("numbers", stale_draft)
    assert warehouse["numbers"].count() == 2


def test_partition_count_is_bounded_for_sparse_keys(spark, warehouse, settings):
    settings({RANGE_PARTITIONS_CONF: 5})
    sparse_df = spark.range(200).select(
        F.when(F.col("id") > 0, F.xxhash64("id")).alias("id")
    )
    partitioned_table = RangePartitionedTable(warehouse, "numbers", "id")
    partitioned_table.replace(sparse_df)
    assert len(warehouse.current("numbers").parts) == 5
    assert_same_rows(partitioned_table.around(sparse_df), sparse_df)
