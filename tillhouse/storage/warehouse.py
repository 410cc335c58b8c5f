"""A warehouse of named Parquet tables under one root, with atomic writes per table."""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Any, Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.session import scale_partitions_for_scan, apply_job_settings
from tillhouse.storage.folders import Folder
from tillhouse.storage.versions import VersionedFolder

_UNPARTITIONED = ""
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Every rebuild rewrites its tables, and Spark's default Snappy codec produces much larger files.
_DEFAULT_CODEC = "zstd"


class TableSource(Protocol):
    """Interface for looking up tables by name."""

    def __getitem__(self, table: str) -> DataFrame: ...

    def names(self) -> list[str]: ...


@dataclass(frozen=True)
class Version:
    """A table snapshot as of the write id ``write``. ``parts`` lists each partition's folders, oldest first."""

    write: str
    schema: StructType
    partition_by: str | None
    parts: dict[str, list[str]]
    notes: dict[str, Any] = field(default_factory=dict)

    def written_partitions(self) -> list[str]:
        """Return the partitions to which this version's write added rows."""
        return [
            partition
            for partition, folders in self.parts.items()
            if _get_write_id(folders[-1]) == self.write
        ]

    def partition_as_table(self, partition: str, schema: StructType) -> "Version":
        """Return one partition as an unpartitioned version, with only the columns in ``schema``."""
        return Version(
            self.write, schema, None, {_UNPARTITIONED: self.parts.get(partition, [])}
        )


class Warehouse:
    """Reads and writes tables by name.

    Reads fall back to the optional ``base`` tables, which are never modified, until the warehouse writes a table of
    the same name. A write's extra keyword arguments are stored as commit metadata and returned by ``notes``.
    Partition columns with a leading underscore only control the storage layout and are hidden from readers.
    """

    def __init__(self, spark: SparkSession, root: str, base: TableSource | None = None):
        self.spark = apply_job_settings(spark)
        self.root = root.rstrip("/")
        self.base = base

    def __contains__(self, table: str) -> bool:
        """Return whether this warehouse has a committed version of ``table``."""
        return self.current(table) is not None

    def __getitem__(self, table: str) -> DataFrame:
        """Return the current snapshot of ``table``, which later writes do not affect."""
        if version := self.current(table):
            return self.rows(table, version)
        if self.base is None:
            raise KeyError(f"there is no table {table} in {self.root}")
        return self.base[table]

    def names(self) -> list[str]:
        """Return the names of all readable tables, including base tables."""
        committed_tables = {
            name for name in Folder(self.spark, self.root).names() if name in self
        }
        return sorted(committed_tables.union(self.base.names() if self.base else ()))

    def current(self, table: str) -> Version | None:
        """Return the latest committed version of ``table``, or ``None`` if there is none."""
        marker = self.versions(table).newest()
        return marker and Version(
            **marker | {"schema": StructType.fromJson(marker["schema"])}
        )

    def notes(self, table: str) -> dict[str, Any]:
        """Return the metadata of the latest commit to ``table``, or an empty dict if there is none."""
        version = self.current(table)
        return version.notes if version else {}

    def rows(self, table: str, version: Version) -> DataFrame:
        """Read a committed or staged version of ``table``."""
        if version.partition_by and not version.partition_by.startswith("_"):
            return self._rows_with_partition(table, version)
        schema = StructType(
            [column for column in version.schema if column.name != version.partition_by]
        )
        paths = [
            f"{self.root}/{table}/{folder}"
            for folders in version.parts.values()
            for folder in folders
        ]
        if not paths:
            return self._no_rows(schema)
        return scale_partitions_for_scan(self.spark.read.schema(schema).parquet(*paths))

    def partitions(self, table: str, values: Iterable[object]) -> DataFrame:
        """Read the partitions in ``values`` without listing the files of other partitions."""
        version = self.current(table)
        requested = _partition_names(values)
        parts = {
            partition: folders
            for partition, folders in version.parts.items()
            if partition in requested
        }
        return self.rows(table, replace(version, parts=parts))

    def replace(
        self, table: str, rows: DataFrame, partition_by: str | None = None, **notes: Any
    ) -> DataFrame:
        """Overwrite the table's data and schema with ``rows``, and return the stored rows."""
        return self.publish(table, self.draft(table, rows, partition_by), **notes)

    def append(
        self, table: str, rows: DataFrame, partition_by: str | None = None, **notes: Any
    ) -> DataFrame:
        """Append ``rows`` without rewriting existing data, and return them. A base table is copied in first."""
        if self.base and table not in self and table in self.base.names():
            self.replace(table, self.base[table], partition_by)
        return self.rows(table, self._add(table, rows, partition_by, (), notes))

    def replace_partitions(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str,
        values: Iterable[object],
        **notes: Any,
    ) -> None:
        """Overwrite the partitions in ``values`` with the matching ``rows``. Those with no match become empty."""
        to_replace = _partition_names(values)
        value = rows[partition_by].cast("string")
        matching_df = rows.filter(
            value.isin(*to_replace) | (value.isNull() & (_NULL_PARTITION in to_replace))
        )
        self._add(table, matching_df, partition_by, to_replace, notes)

    def draft(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> Version:
        """Stage ``rows`` for ``table`` without exposing them to readers, so that they can be validated first."""
        codec = (
            self.spark.conf.get("spark.sql.parquet.compression.codec", None)
            or _DEFAULT_CODEC
        )
        versions = self.versions(table)
        writer = rows.write.format("parquet").option("compression", codec)
        if partition_by is None:
            write_id = versions.draft(writer)
            return Version(write_id, rows.schema, None, {_UNPARTITIONED: [write_id]})
        write_id = versions.draft(writer.partitionBy(partition_by))
        parts = {
            unquote(folder.partition("=")[2]): [folder]
            for folder in self._partition_folders(table, write_id)
        }
        return Version(write_id, rows.schema, partition_by, parts)

    def publish(self, table: str, draft: Version, **notes: Any) -> DataFrame:
        """Commit a staged version as the table's full contents, and return its rows."""
        self._record(table, replace(draft, notes=notes))
        return self.rows(table, draft)

    def rewrite(self, table: str, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite ``table`` using ``transform``, preserving its partitioning and commit metadata."""
        version = self.current(table)
        if version and version.partition_by:
            updated_df = transform(self._rows_with_partition(table, version)).hint(
                "rebalance", version.partition_by
            )
            self.replace(table, updated_df, version.partition_by, **version.notes)
        else:
            self.replace(table, transform(self[table]), **self.notes(table))

    def compact(self, table: str) -> None:
        """Compact a table that spans multiple writes into one, preserving its rows and commit metadata."""
        version = self.current(table)
        if version and len(_group_folders_by_write(version)) > 1:
            self.rewrite(table, lambda rows: rows)

    def superseded(self, table: str) -> list[str]:
        """Return folders the table no longer references. A retention job may delete them once their readers finish."""
        # List the writes first, so that one that commits concurrently is excluded from the result.
        write_ids, version, unused = (
            self.versions(table).past_writes(),
            self.current(table),
            [],
        )
        in_use = _group_folders_by_write(version) if version else {}
        for write_id in write_ids:
            if write_id not in in_use and write_id != version.write:
                unused.append(write_id)
            elif version.partition_by:
                unused += sorted(
                    set(self._partition_folders(table, write_id)).difference(
                        in_use.get(write_id, ())
                    )
                )
        return [f"{self.root}/{table}/{folder}" for folder in unused]

    def discard_superseded(self, table: str) -> list[str]:
        """Delete the superseded writes created by this process, and return the remaining superseded folders."""
        versions = self.versions(table)
        prefix = f"{self.root}/{table}/"
        return [
            path
            for path in self.superseded(table)
            if not versions.remove_own(path.removeprefix(prefix))
        ]

    def versions(self, table: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{table}")

    def _add(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | None,
        to_replace: Collection[str],
        notes: dict[str, Any],
    ) -> Version:
        """Commit ``rows`` plus the existing partitions not in ``to_replace``. Return the staged version of ``rows``."""
        existing = self.current(table) or Version("", rows.schema, partition_by, {})
        if existing.partition_by != partition_by:
            raise ValueError(
                f"{table} is partitioned by {existing.partition_by}, not by {partition_by}"
            )
        if rows.schema.simpleString() != existing.schema.simpleString():
            rows = self._no_rows(existing.schema).unionByName(
                rows, allowMissingColumns=True
            )
        draft = self.draft(table, rows, partition_by)
        parts = {
            partition: folders
            for partition, folders in existing.parts.items()
            if partition not in to_replace
        }
        parts |= {
            partition: parts.get(partition, []) + folders
            for partition, folders in draft.parts.items()
        }
        self._record(table, replace(draft, parts=parts, notes=notes))
        return draft

    def _record(self, table: str, version: Version) -> None:
        self.versions(table).publish(
            version.write, vars(version) | {"schema": version.schema.jsonValue()}
        )

    def _rows_with_partition(self, table: str, version: Version) -> DataFrame:
        scans = [
            self.spark.read.schema(version.schema)
            .option("basePath", f"{self.root}/{table}/{write_id}")
            .parquet(*(f"{self.root}/{table}/{folder}" for folder in folders))
            for write_id, folders in _group_folders_by_write(version).items()
        ]
        return (
            reduce(DataFrame.union, scans) if scans else self._no_rows(version.schema)
        )

    def _no_rows(self, schema: StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema).limit(0)

    def _partition_folders(self, table: str, write_id: str) -> list[str]:
        return [
            f"{write_id}/{name}"
            for name in Folder(self.spark, f"{self.root}/{table}/{write_id}").names()
            if "=" in name
        ]


def _partition_names(values: Iterable[object]) -> set[str]:
    return {_NULL_PARTITION if value is None else str(value) for value in values}


def _group_folders_by_write(version: Version) -> dict[str, list[str]]:
    folders_by_write = defaultdict(list)
    for folders in version.parts.values():
        for folder in folders:
            folders_by_write[_get_write_id(folder)].append(folder)
    return folders_by_write


def _get_write_id(folder: str) -> str:
    return folder.partition("/")[0]
