"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.made_up import to_arrow_table, make_edge_case_tables, write_shop_tables
from tests.plain_readers import DeliveredFile, read_delivery
from tillhouse.schemas import SCHEMAS
from tillhouse.session import STARTUP_SETTINGS, apply_job_settings
from tillhouse.sources.delivery import PackedDelivery
from tillhouse.storage.tables import Tables
from tillhouse.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.sql.shuffle.partitions", "4")
        # Results must not depend on the session time zone, so test in one with DST and a half-hour UTC offset.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config(map=STARTUP_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield apply_job_settings(session)
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_shop_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_shop_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def delivered(
    spark: SparkSession, medium_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> list[DeliveredFile]:
    """Return the files in ``medium_dir``, parsed by the reference readers."""
    return list(read_delivery(spark, medium_dir, tmp_path_factory.mktemp("avro")))


@pytest.fixture
def table(spark: SparkSession) -> Callable[[str, list[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame with the schema of the named shop table."""
    return lambda name, rows: spark.createDataFrame(
        to_arrow_table(name, rows), SCHEMAS[name]
    )


@pytest.fixture
def packed(
    table: Callable[[str, list[tuple]], DataFrame],
) -> Callable[[dict[str, str | bytes]], PackedDelivery]:
    """Return a factory that builds a ``PackedDelivery`` from ``{file name: content}``."""

    def make_file_rows(files: dict[str, str | bytes], py_type: type) -> list[tuple]:
        return [
            (name, datetime(2025, 1, 1), data)
            for name, data in files.items()
            if isinstance(data, py_type)
        ]

    return lambda files: PackedDelivery(
        table("text_files", make_file_rows(files, str)),
        table("binary_files", make_file_rows(files, bytes)),
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def shop(spark: SparkSession, tmp_path: Path) -> Callable[..., Warehouse]:
    """Return a factory that builds a warehouse seeded with the given rows per table; other tables are empty."""

    def make_warehouse(**tables: list[tuple]) -> Warehouse:
        return Warehouse(
            spark,
            str(tmp_path / "warehouse"),
            Tables(spark, write_shop_tables(tmp_path, **tables)),
        )

    return make_warehouse


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, object]], None]]:
    """Yield a function that overrides session config. The original values are restored on teardown."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
