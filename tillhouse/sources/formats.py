"""File formats supported in a delivery. Each format has a single reader, regardless of file size or location."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.sources.avro_files import avro_kinds, read_avro
from tillhouse.sources.csv_files import parse_csv_cells, read_csv
from tillhouse.sources.inference import with_inferred_types
from tillhouse.sources.json_files import json_cells, read_json
from tillhouse.sources.parquet_files import parquet_kinds, read_parquet
from tillhouse.sources.stored_files import StoredFiles
from tillhouse.sources.workbooks import read_workbooks, workbook_cells

Files = DataFrame | StoredFiles


@dataclass(frozen=True)
class FileFormat:
    """A format's reader functions: ``read`` returns records; ``kinds`` returns ``column_name`` and type (``kind``).

    Both take a DataFrame with one row per file, or ``StoredFiles`` if ``from_storage`` is set.
    """

    is_text: bool
    read: Callable[[Files, StructType], DataFrame]
    kinds: Callable[[Files], DataFrame]
    from_storage: bool = False


CSV = FileFormat(
    is_text=True,
    read=read_csv,
    kinds=lambda files: with_inferred_types(parse_csv_cells(files)),
)
JSON = FileFormat(
    is_text=True,
    read=read_json,
    kinds=lambda files: with_inferred_types(json_cells(files), times_by_name=True),
)
PARQUET = FileFormat(is_text=False, read=read_parquet, kinds=parquet_kinds)
AVRO = FileFormat(is_text=False, read=read_avro, kinds=avro_kinds, from_storage=True)
WORKBOOK = FileFormat(
    is_text=False,
    read=read_workbooks,
    kinds=lambda files: with_inferred_types(workbook_cells(files)),
)
