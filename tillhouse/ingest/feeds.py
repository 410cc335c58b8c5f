"""Feed definitions that map delivered files to source tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.schemas import SOURCE_SCHEMAS
from tillhouse.sources.delivery import Delivery
from tillhouse.sources.formats import AVRO, CSV, JSON, PARQUET, WORKBOOK, FileFormat
from tillhouse.sources.inference import infer_schema
from tillhouse.sources.workbooks import supports_legacy_workbooks


@dataclass(frozen=True)
class Feed:
    """The file name patterns, file format and schema of one source table.

    With ``all_columns``, undeclared named columns from any file are also loaded, with types inferred from all their
    values.
    """

    table: str
    patterns: tuple[str, ...]
    file_format: FileFormat
    schema: StructType
    all_columns: bool = False

    def files(self, delivery: Delivery) -> DataFrame:
        """Read the matching files in ``delivery`` as whole files."""
        return delivery.files(self.patterns, self.file_format.is_text)

    def records(self, delivery: Delivery) -> DataFrame:
        """Read the feed's records from ``delivery``, in the layout described in ``tillhouse.sources.records``."""
        schema = (
            infer_schema(self.kinds(delivery), self.schema)
            if self.all_columns
            else self.schema
        )
        return delivery.records(self.patterns, self.file_format, schema)

    def kinds(self, delivery: Delivery) -> DataFrame:
        """Return the ``column_name`` and ``kind`` of the values in the feed's files, for schema inference."""
        return delivery.kinds(self.patterns, self.file_format)


def _get_workbook_patterns(stem: str) -> tuple[str, ...]:
    return (
        (f"{stem}.xlsx", f"{stem}.xls")
        if supports_legacy_workbooks()
        else (f"{stem}.xlsx",)
    )


# Feeds for a sharded export.
FEEDS = {
    table: Feed(table, patterns, file_format, SOURCE_SCHEMAS[table])
    for table, patterns, file_format in (
        ("customers", ("*.csv",), CSV),
        ("login_attempts", ("login_attempts_*.json",), JSON),
        ("coupons", ("coupons.json",), JSON),
        ("shop_orders", ("order-*.parquet",), PARQUET),
        ("order_items", ("order_item-*.avro",), AVRO),
        ("products", _get_workbook_patterns("product-*"), WORKBOOK),
        ("product_categories", _get_workbook_patterns("product_category"), WORKBOOK),
        ("suppliers", _get_workbook_patterns("supplier-*"), WORKBOOK),
    )
}

# File names used when a table is exported as a single file.
SINGLE_FILES = {
    "shop_orders": "order.parquet",
    "order_items": "order_item.avro",
    "products": "product.xls",
    "product_categories": "product_category.xls",
    "suppliers": "supplier.xls",
}


def build_delivery_feeds(
    patterns: Mapping[str, Sequence[str]] | None = None, all_columns: bool = False
) -> dict[str, Feed]:
    """Build feeds for both sharded and single-file exports. ``patterns`` overrides the file patterns per table."""
    patterns_by_table = {
        table: (*FEEDS[table].patterns, name) for table, name in SINGLE_FILES.items()
    } | dict(patterns or {})
    return {
        table: replace(
            feed,
            patterns=tuple(patterns_by_table.get(table, feed.patterns)),
            all_columns=all_columns,
        )
        for table, feed in FEEDS.items()
    }
