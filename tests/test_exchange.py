"""Tests for export compatibility with other tools, JDBC reads and writes, and ad hoc SQL."""

import csv
import json
from datetime import datetime
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import assert_same_rows
from tests.made_up import HUGE_ID, stored_rows
from tillhouse.exchange.adhoc import run_sql
from tillhouse.exchange.database import get_default_database
from tillhouse.exchange.exports import (
    get_current_export_path,
    export_csv,
    export_json_columns,
    read_csv_export,
)
from tillhouse.schemas import SCHEMAS
from tillhouse.storage.tables import Tables


def test_stdlib_csv_reader_reads_export_without_data_loss(spark, awkward_dir, tmp_path):
    records = []
    for file in Path(
        export_csv(
            Tables(spark, awkward_dir)["customers"].repartition(3), str(tmp_path)
        )
    ).glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == SCHEMAS["customers"].names
        records += map(tuple, rows)
    source_rows = stored_rows(awkward_dir, "customers")
    assert_same_rows(
        records,
        [
            tuple("" if value is None else str(value) for value in row)
            for row in source_rows
        ],
    )


def test_csv_export_round_trips_special_characters(spark, table, tmp_path):
    texts = [
        "".join(characters)
        for size in (1, 2, 3)
        for characters in product('a",\\# \r\n\0', repeat=size)
    ]
    customers = table(
        "customers", [(None, text, None, "NA", None, text) for text in texts]
    )
    export_csv(customers, str(tmp_path))
    assert_same_rows(read_csv_export(spark, str(tmp_path), customers.schema), customers)


def test_export_replaces_previous_export(spark, table, tmp_path):
    with pytest.raises(FileNotFoundError):
        get_current_export_path(spark, str(tmp_path))
    for rows in ([(1, 10), (2, 20)], [(None, None)], []):
        export_csv(table("coupons", rows), str(tmp_path))
        assert_same_rows(
            read_csv_export(spark, str(tmp_path), SCHEMAS["coupons"]), rows
        )
        assert tmp_path / (tmp_path / "_current").read_text().strip() == Path(
            get_current_export_path(spark, str(tmp_path))
        )


def test_json_shards_have_name_prefix_row_limit_and_zero_based_index(table, tmp_path):
    attempts = [
        (attempt_id, None, True, datetime(1969, 12, 31, 23, 59, 59, 999_999))
        for attempt_id in range(10)
    ]
    attempts += [(None, None, None, None)] * 10
    path = export_json_columns(
        table("login_attempts", attempts), str(tmp_path), "login_attempts", shard_rows=3
    )
    rows = []
    for file in Path(path).glob("[!_.]*"):
        assert file.match("login_attempts_*.json")
        columns = json.loads(file.read_text())
        assert list(columns) == SCHEMAS["login_attempts"].names
        assert all(
            list(cells) == ["0", "1", "2"][: len(columns["id"])]
            for cells in columns.values()
        )
        rows += zip(*(cells.values() for cells in columns.values()))
    assert_same_rows(
        rows, [(attempt_id, None, True, -1) for attempt_id in range(10)] + attempts[10:]
    )


def test_jdbc_table_is_overwritten_and_read_in_partitions(spark, table):
    database = get_default_database(spark)
    orders = [
        (key, HUGE_ID, None, datetime(2024, 3, 10, 2, 30, 0, 1))
        for key in (None, -5, 0, 0, 70, HUGE_ID)
    ]
    database.replace("handed_over", table("coupons", [(1, 10)]))
    for _ in range(2):
        database.replace("handed_over", table("shop_orders", orders))
    result = database.read("handed_over", split_by="id")
    assert result.rdd.getNumPartitions() == database.connections
    assert_same_rows(result, orders)
    assert_same_rows(
        database.query('SELECT COUNT("id") AS ids FROM handed_over'), [(5,)]
    )


@pytest.mark.parametrize("parts", [1, 3, 50])
def test_jdbc_query_returns_same_rows_for_any_partition_count(spark, table, parts):
    database = get_default_database(spark)
    rows = [(key, 10) for key in (None, None, -(2**63), 0, 0, 1, HUGE_ID)]
    database.replace("asked", table("coupons", [*rows, (2, 99)]))
    result = database.query(
        'SELECT "id" AS "code", "discount_percent" FROM asked WHERE "discount_percent" < 50',
        "code",
        parts,
    )
    assert result.rdd.getNumPartitions() == parts
    assert_same_rows(result, rows)


def test_jdbc_overwrite_leaves_no_duplicates_after_task_retry(
    spark, table, monkeypatch
):
    database = get_default_database(spark)
    df = table("coupons", [(1, 10), (2, 20)])
    save = DataFrameWriter.save

    def save_with_duplicate_insert(writer, **options):
        monkeypatch.undo()
        save(writer, **options)
        df.limit(1).write.jdbc(database.url, "repeated", mode="append")

    monkeypatch.setattr(DataFrameWriter, "save", save_with_duplicate_insert)
    database.replace("repeated", df)
    assert_same_rows(database.read("repeated", split_by="id"), df)


def test_run_sql_resolves_base_and_written_tables(shop, table):
    warehouse = shop(coupons=[(1, 10), (2, 20)])
    warehouse.replace("extra", table("coupons", [(2, 5)]))
    query = "SELECT sum(discount_percent) FROM (TABLE coupons UNION ALL TABLE extra) WHERE id = :id"
    assert_same_rows(run_sql(warehouse, query, {"id": 2}), [(25,)])
