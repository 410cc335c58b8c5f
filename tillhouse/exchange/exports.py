"""Export tables as folders of CSV files or column-oriented JSON shards.

Each export fully replaces the previous one. It is written to a new subfolder and published only when complete, so
consumers never see a mix of two exports. External tools can find that subfolder in the ``_current`` pointer file.
"""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tillhouse.functions.times import to_epoch_millis
from tillhouse.sources.delivery import FolderDelivery
from tillhouse.sources.formats import JSON
from tillhouse.sources.records import select_data_rows
from tillhouse.storage.versions import VersionedFolder

POINTER_FILE = "_current"

# Standard CSV dialect: a header row, doubled quotes instead of backslash escapes, and whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def get_current_export_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest complete export in ``folder``."""
    export_folder = VersionedFolder(spark, folder)
    if marker := export_folder.newest():
        return export_folder.child(marker["write"])
    raise FileNotFoundError(f"{folder} holds no complete export")


def export_csv(df: DataFrame, folder: str) -> str:
    """Write UTF-8 CSV files with headers and return their path. Nulls and empty strings become empty fields."""
    writer = df.write.format("csv").options(**_CSV_OPTIONS, emptyValue="")
    return _publish(writer, VersionedFolder(df.sparkSession, folder))


def read_csv_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the current CSV export. Unlike in a delivery, tokens such as ``NA`` are not converted to null."""
    return (
        spark.read.options(**_CSV_OPTIONS)
        .schema(schema)
        .csv(get_current_export_path(spark, folder))
    )


def export_json_columns(
    df: DataFrame, folder: str, prefix: str, shard_rows: int = 100_000
) -> str:
    """Write ``<prefix>_*.json`` files of at most ``shard_rows`` rows each, and return their path.

    Each file holds one ``{column: {row label: value}}`` object, labelled from "0". Timestamps are epoch milliseconds.
    """
    if shard_rows < 1:
        raise ValueError("a shard holds at least one row")
    record = F.struct(*(_to_json_value(field).alias(field.name) for field in df.schema))
    # Row ids are unique, so integer division assigns at most shard_rows rows to each shard.
    shard_id = F.call_function(
        "div", F.monotonically_increasing_id(), F.lit(shard_rows)
    )
    # Sort so that shard assignment is deterministic across task retries, regardless of input order.
    sharded_df = df.sortWithinPartitions(*df.columns).select(
        record.alias("record"), shard_id.alias("shard")
    )
    shards = sharded_df.groupBy("shard").agg(F.collect_list("record").alias("records"))
    shards = shards.withColumn(
        "labels", F.sequence(F.lit(0), F.size("records") - 1).cast("array<string>")
    )
    columns = [
        F.map_from_arrays("labels", F.col("records").getField(name)).alias(name)
        for name in df.columns
    ]
    writer = shards.select(*columns).write.format("json").option("maxRecordsPerFile", 1)
    writer = writer.option("mapreduce.output.basename", f"{prefix}_part")
    return _publish(writer, VersionedFolder(df.sparkSession, folder))


def read_json_export(
    spark: SparkSession, folder: str, prefix: str, schema: StructType
) -> DataFrame:
    """Read the current JSON export with the same reader used for delivered shards."""
    return select_data_rows(
        FolderDelivery(spark, get_current_export_path(spark, folder)).records(
            [f"{prefix}_*.json"], JSON, schema
        )
    )


def _publish(writer: DataFrameWriter, export_folder: VersionedFolder) -> str:
    write_id = export_folder.draft(writer)
    export_folder.publish(write_id, {})
    export_folder.overwrite_text(POINTER_FILE, f"{write_id}\n")
    return export_folder.child(write_id)


def _to_json_value(field: StructField) -> Column:
    return (
        to_epoch_millis(F.col(field.name))
        if isinstance(field.dataType, TimestampNTZType)
        else F.col(field.name)
    )
