"""Read Avro container files with Spark's native reader, using each file's embedded schema and compression codec.

Avro resolves each file's writer schema against the reader schema. Requesting a union of all primitive types therefore
lets a single scan read files in which a field is missing, numeric or a string. A file is accepted only if the scanned
record count matches the count in its block headers, so a corrupt file contributes no records.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, TimestampType

from tillhouse.functions.times import to_utc_timestamp_ntz
from tillhouse.operators.grouping import count_by_key, filter_not_null, union_by_name
from tillhouse.operators.joins import lookup
from tillhouse.sources.avro_containers import inspect_container
from tillhouse.sources.records import build_records, get_source_column_names
from tillhouse.sources.stored_files import StoredFiles
from tillhouse.sources.typed_cells import SLOT_TYPES, TYPED_CELL_SCHEMA, read_typed_cell
from tillhouse.storage.scratch import materialize

# The fully qualified class name makes the reader available without an extra package.
AVRO_READER = "org.apache.spark.sql.avro.AvroFileFormat"

_PRIMITIVE_UNION = ["null", "boolean", "long", "double", "string", "bytes"]
_SLOT_OF_TYPE = {"int": "whole", "float": "real"} | {
    sql_type: slot for slot, sql_type in reversed(SLOT_TYPES.items())
}

# Maps Avro primitive and logical types to Spark type names; any other type maps to string.
_KINDS = {
    "null": None,
    "boolean": "boolean",
    "int": "bigint",
    "long": "bigint",
    "float": "double",
    "double": "double",
    "decimal": "double",
    "date": "date",
    "timestamp-millis": "timestamp",
    "timestamp-micros": "timestamp",
    "local-timestamp-millis": "timestamp",
    "local-timestamp-micros": "timestamp",
}


def read_avro(files: StoredFiles, schema: StructType) -> DataFrame:
    """Read Avro records using ``schema``. Fields are matched by exact name; missing fields are null."""
    containers = materialize(_inspect_containers(files))
    cell_columns = [f"cell_{index}" for index in range(len(schema))]
    empty = containers.limit(0).select(
        "stored_name",
        *(F.lit(None).cast(TYPED_CELL_SCHEMA).alias(name) for name in cell_columns),
    )
    decoded = union_by_name(
        [empty, *_build_scans(files, containers, get_source_column_names(schema))]
    )
    # Materialize so that the count check and the output use the same records.
    decoded = materialize(
        decoded.withColumn("record_no", F.monotonically_increasing_id())
    )

    with_counts = containers.join(
        count_by_key(decoded, "stored_name", "found"), "stored_name", "left"
    ).fillna({"found": 0})
    count_error = F.when(
        F.col("found") != F.col("record_count"), "a block cannot be decoded"
    )
    file_status = with_counts.withColumn("problem", F.coalesce("problem", count_error))
    has_valid_records = F.isnull("problem") & (F.col("found") > 0)
    valid_files = file_status.filter(has_valid_records).select(
        "stored_name", "file_name", "modified_at"
    )
    # Force a shuffle hash join: the materialized records compress so well that Spark would otherwise broadcast them.
    records = lookup(decoded, valid_files.hint("shuffle_hash"), "stored_name")
    placeholders = file_status.filter(~has_valid_records).select(
        "file_name", "modified_at", "problem"
    )
    return build_records(
        union_by_name([records, placeholders]),
        schema,
        [F.col(name) for name in cell_columns],
        read_typed_cell,
    )


def avro_kinds(files: StoredFiles) -> DataFrame:
    """Return the ``column_name`` and type (``kind``) of each field in the schemas of non-empty files."""
    column_types = [
        (field["name"], _KINDS.get(type_name, "string"))
        for schema in _collect_distinct_schemas(_inspect_containers(files))
        for field in json.loads(schema)["fields"]
        for type_name in _type_names(field["type"])
    ]
    return files.names.sparkSession.createDataFrame(
        column_types, "column_name string, kind string"
    )


def _inspect_containers(files: StoredFiles) -> DataFrame:
    """Return one row per file with its ``schema`` and ``record_count``, or an error message in ``problem``."""

    @F.arrow_udf("schema string, record_count bigint, problem string")
    def inspect_udf(contents: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"schema": pa.string(), "record_count": pa.int64(), "problem": pa.string()}
        )
        return pa.array(
            [inspect_container(content.as_buffer()) for content in contents],
            result_type,
        )

    inspected = files.scan("binaryFile").select(
        "stored_name", inspect_udf("content").alias("container")
    )
    containers = files.names.join(inspected, "stored_name", "left").select(
        *files.names.columns, "container.*"
    )
    # Scans skip zero-byte files, so their record count is null after the left join.
    error_message = F.when(F.isnull("record_count"), "not an Avro container").otherwise(
        F.col("problem")
    )
    return containers.withColumn("problem", error_message)


def _collect_distinct_schemas(containers: DataFrame) -> list[str]:
    """Collect the distinct writer schemas of non-empty files. There is one per version of the exporting program."""
    non_empty = filter_not_null(containers, "schema").filter(F.col("record_count") > 0)
    return sorted(row.schema for row in non_empty.select("schema").distinct().collect())


def _build_scans(
    files: StoredFiles, containers: DataFrame, column_names: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield one scan per reader schema.

    All files share a scan unless they differ in a requested non-primitive field, such as an enum or a timestamp.
    """
    schema_groups = defaultdict(list)
    for schema in _collect_distinct_schemas(containers):
        schema_groups[
            json.dumps(_build_reader_schema(json.loads(schema), column_names))
        ].append(schema)
    for reader_schema, writer_schemas in schema_groups.items():
        aliased_schema = json.loads(reader_schema) | {
            "aliases": sorted(
                {_full_name(json.loads(schema)) for schema in writer_schemas}
            )
        }
        try:
            scan = files.scan(
                AVRO_READER,
                avroSchema=json.dumps(aliased_schema),
                ignoreCorruptFiles=True,
            )
        except Py4JJavaError as error:
            if error.java_exception.getClass().getName().startswith("org.apache.avro."):
                continue
            raise
        rows = scan.select(
            "stored_name",
            *(
                _typed_cell(scan[name], scan.schema[name].dataType).alias(
                    f"cell_{index}"
                )
                for index, name in enumerate(
                    f"wanted_field_{index}" for index in range(len(column_names))
                )
            ),
        )
        matching_files = containers.filter(F.col("schema").isin(writer_schemas))
        yield (
            rows
            if len(schema_groups) == 1
            else rows.join(matching_files, "stored_name", "left_semi")
        )


def _build_reader_schema(writer_schema: dict, column_names: Sequence[str]) -> dict:
    """Build the reader schema for ``writer_schema``. Fields are renamed because Spark is case-insensitive.

    A non-primitive type must be requested exactly as written, along with any types it may reference.
    """
    primitives = {"int", "float", *_PRIMITIVE_UNION}
    non_primitive_fields = {
        field["name"]: field["type"]
        for field in writer_schema["fields"]
        if set(_type_names(field["type"])) - primitives
    }
    if non_primitive_fields.keys().isdisjoint(column_names):
        non_primitive_fields = {}
    reader_names = {
        name: f"wanted_field_{index}" for index, name in enumerate(column_names)
    }
    fields = [
        {
            "name": reader_names.get(name, f"other_field_{index}"),
            "aliases": [name],
            "type": writer_type,
        }
        for index, (name, writer_type) in enumerate(non_primitive_fields.items())
    ]
    fields += [
        {
            "name": reader_names[name],
            "aliases": [name],
            "type": _PRIMITIVE_UNION,
            "default": None,
        }
        for name in column_names
        if name not in non_primitive_fields
    ]
    return {
        "type": "record",
        "name": _full_name(writer_schema) if non_primitive_fields else "wanted",
        "fields": fields,
    }


def _full_name(record: dict) -> str:
    return (
        record["name"]
        if "." in record["name"]
        else f"{record.get('namespace') or ''}.{record['name']}"
    )


def _type_names(avro_type: str | list | dict) -> list[str]:
    """Return the type's name, preferring its logical type. For a union, return the names of all branches."""
    if isinstance(avro_type, list):
        return [name for branch in avro_type for name in _type_names(branch)]
    if isinstance(avro_type, dict):
        return _type_names(avro_type.get("logicalType") or avro_type.get("type"))
    return [avro_type]


def _typed_cell(value: Column, data_type: DataType) -> Column:
    """Convert a value to a typed cell. Spark reads an Avro union as a struct with one member per branch."""
    is_union = isinstance(data_type, StructType) and data_type.names[:2] == [
        "member0",
        "member1",
    ]
    slots = {
        slot: [F.lit(None).cast(sql_type)] for slot, sql_type in SLOT_TYPES.items()
    }
    for member, member_type in (
        [(value[field.name], field.dataType) for field in data_type]
        if is_union
        else [(value, data_type)]
    ):
        if isinstance(member_type, TimestampType):
            slots["time"].append(to_utc_timestamp_ntz(member))
        elif isinstance(member_type, (StructType, ArrayType, MapType)):
            slots["other"].append(F.to_json(member))
        else:
            slot = _SLOT_OF_TYPE.get(member_type.simpleString(), "other")
            slots[slot].append(member.cast(SLOT_TYPES[slot]))
    return F.struct(
        *(F.coalesce(*members).alias(slot) for slot, members in slots.items())
    )
