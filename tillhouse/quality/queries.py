"""Entry points that run the data quality checks on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts.sales import Sales
from tillhouse.operators.grouping import union_with_labels
from tillhouse.quality import accounts, order_lines
from tillhouse.quality.profiling import (
    FOREIGN_KEYS,
    TABLES_WITH_IDS,
    check_foreign_key,
    profile_columns,
    find_duplicate_ids,
)
from tillhouse.schemas import SOURCE_SCHEMAS
from tillhouse.storage.tables import Tables, create_scratch_warehouse


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and distinct values in every column of the eight source tables."""
    tables = Tables(spark, data_dir)
    return union_with_labels(
        {name: profile_columns(tables[name]) for name in SOURCE_SCHEMAS}, "table_name"
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids, which cause join fan-out in the marts. One version means exact duplicates; more mean a conflict."""
    tables = Tables(spark, data_dir)
    return union_with_labels(
        {name: find_duplicate_ids(tables[name]) for name in TABLES_WITH_IDS},
        "table_name",
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphan keys in each of the seven foreign key columns."""
    tables = Tables(spark, data_dir)
    checks = {
        f"{table}.{column}": check_foreign_key(tables[table], column, tables[target])
        for table, column, target in FOREIGN_KEYS
    }
    return union_with_labels(checks, "reference")


def validate_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the order lines into accepted and quarantine tables, and return the quarantine with rejection reasons."""
    return order_lines.validate_order_items(create_scratch_warehouse(spark, data_dir))


def incomplete_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished orders whose stored value is missing or understated, with the cause."""
    return order_lines.find_incomplete_orders(Sales.of(Tables(spark, data_dir)))


def units_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where units are dropped or double-counted between the order lines and the seller and supplier marts."""
    tables = Tables(spark, data_dir)
    return order_lines.reconcile_units(
        Sales.of(tables), tables["product_categories"], tables["suppliers"]
    )


def buyers_without_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyers excluded from the customer ranking because they never logged in successfully."""
    tables = Tables(spark, data_dir)
    return accounts.buyers_without_login(
        Sales.of(tables), tables["login_attempts"], tables["customers"]
    )


def near_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of accounts in the same zip code whose names are within a small edit distance."""
    return accounts.find_near_duplicate_customers(Tables(spark, data_dir)["customers"])


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into persons by matching name and address transitively across address changes."""
    return accounts.resolve_identities(Tables(spark, data_dir)["customers"])


def best_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank persons, rather than accounts, by revenue, with login counts summed across their accounts."""
    tables = Tables(spark, data_dir)
    clusters = accounts.resolve_identities(tables["customers"])
    return accounts.best_persons(clusters, Sales.of(tables), tables["login_attempts"])
