"""Entry points that run the streaming jobs by replaying the tables in a data directory. Each returns its final table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.tables import create_scratch_warehouse
from tillhouse.streaming.logins import (
    CustomerLoginCount,
    FailedLoginAlerts,
    LoginFileLoader,
    SuccessfulLogins,
)
from tillhouse.streaming.orders import (
    BestSellerLeaderboard,
    FinishedOrderValue,
    OrderStatus,
)
from tillhouse.streaming.replay import replay


def stream_ingest_login_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each login shard exactly once as it arrives."""
    return replay(LoginFileLoader(create_scratch_warehouse(spark, data_dir)))


def stream_successful_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate successful logins from a stream that may redeliver attempts."""
    return replay(SuccessfulLogins(create_scratch_warehouse(spark, data_dir)))


def stream_customer_login_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of successful logins per customer."""
    return replay(CustomerLoginCount(create_scratch_warehouse(spark, data_dir)))


def stream_failed_login_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for five or more failed logins on an account within a sliding ten-minute window."""
    return replay(FailedLoginAlerts(create_scratch_warehouse(spark, data_dir)))


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest state of every order from a stream with late and duplicate updates."""
    return replay(OrderStatus(create_scratch_warehouse(spark, data_dir)))


def stream_finished_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value of finished orders from separate order and order line streams."""
    return replay(FinishedOrderValue(create_scratch_warehouse(spark, data_dir)))


def stream_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a leaderboard of each day's ten best-selling products as order lines arrive."""
    return replay(BestSellerLeaderboard(create_scratch_warehouse(spark, data_dir)))
