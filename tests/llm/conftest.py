"""Shared fixtures for the text operator tests."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def documents(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from ``(doc_id, text)`` pairs, with any extra columns set to "extra"."""

    def make_documents(rows, *extra_columns: str) -> DataFrame:
        ids, texts = list(zip(*rows)) or ((), ())
        table = pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
        return spark.createDataFrame(table).select(
            "*", *(F.lit("extra").alias(name) for name in extra_columns)
        )

    return make_documents


@pytest.fixture(scope="session")
def stored(medium_dir: str) -> Callable[..., list[tuple]]:
    """Return a function that reads the given columns of a table without Spark."""
    return lambda name, *columns: list(
        zip(
            *pq.read_table(f"{medium_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
