"""Parallel JDBC reads and writes for relational database tables."""

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import is_local_mode

URL_SETTING = "spark.tillhouse.jdbc.url"


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``options`` are Spark JDBC options, such as ``user``; ``connections`` limits parallelism."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def replace(self, table: str, rows: DataFrame) -> None:
        """Drop ``table`` and recreate it with the schema and contents of ``rows``.

        Each task commits independently, so losing an executor right after its commit inserts duplicates on retry.
        The row count is therefore verified after the write, which is retried once on a mismatch.
        """
        writer = (
            rows.write.format("jdbc")
            .mode("overwrite")
            .options(batchsize=10_000, numPartitions=self.connections)
        )
        expected_count = rows.count()
        for _ in range(2):
            writer.options(**self.options).save(url=self.url, dbtable=table)
            (written_count,) = self.query(
                f"SELECT COUNT(*) AS written FROM {table}"
            ).first()
            if written_count == expected_count:
                return
        raise RuntimeError(
            f"{table} holds {written_count} rows instead of {expected_count}"
        )

    def index(self, table: str, column: str) -> None:
        """Create an index on a join or filter column. Replacing the table drops the index."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().execute(
                f"CREATE INDEX {table}_{column} ON {table} ({self._quoted(column)})"
            )

    def read(
        self, table: str, split_by: str, num_partitions: int | None = None
    ) -> DataFrame:
        """Read ``table`` in parallel, range-partitioned on the integer column ``split_by``.

        ``num_partitions`` defaults to one per connection. Every row belongs to exactly one partition, and null keys
        go to the first. Filters and projections on the result are pushed down to the database.
        """
        reader = self._reader().option("dbtable", table)
        column = self._quoted(split_by)
        lower_bound, upper_bound = self.query(
            f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}"
        ).first()
        if lower_bound != upper_bound:
            reader.options(
                partitionColumn=split_by, lowerBound=lower_bound, upperBound=upper_bound
            )
            reader.option("numPartitions", num_partitions or self.connections)
        return reader.load()

    def query(
        self, sql: str, split_by: str | None = None, num_partitions: int | None = None
    ) -> DataFrame:
        """Run ``sql`` in the database, partitioned as in ``read`` if ``split_by`` is set, else over one connection."""
        if split_by:
            return self.read(f"({sql}) answer", split_by, num_partitions)
        return self._reader().option("query", sql).load()

    def _quoted(self, column: str) -> str:
        quote = "`" if self.url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'
        return f"{quote}{column}{quote}"

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format("jdbc").options(
            fetchsize=10_000, preferTimestampNTZ=True
        )
        return reader.options(**self.options).option("url", self.url)


def get_default_database(spark: SparkSession) -> Database:
    """Return the database configured by ``spark.tillhouse.jdbc.url``.

    If it is unset, local mode falls back to the in-memory Derby database that ships with Spark. That database is
    not visible to other processes, so a cluster must configure an external one.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return Database(spark, url)
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(spark, "jdbc:derby:memory:tillhouse;create=true")


def equals_exactly(column: str, value: str) -> Column:
    """Compare a database column with ``value`` byte for byte.

    Many databases ignore trailing spaces or case in ``=``. The prefix filter is pushed down to reduce the rows
    fetched, and Spark performs the exact comparison.
    """
    return F.col(column).startswith(value) & (
        F.col(column).cast("binary") == F.lit(value.encode())
    )
