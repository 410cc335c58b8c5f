"""Check every query expressible in SQL against its reference SQL, on both shop data and edge-case data."""

import pytest

from tests.comparing import assert_matches_sql
from tillhouse.exchange import queries as exchange
from tillhouse.incremental import queries as incremental
from tillhouse.incremental import sql as incremental_sql
from tillhouse.marts import queries as marts
from tillhouse.marts import sql as marts_sql
from tillhouse.mining import queries as mining
from tillhouse.mining import sql as mining_sql
from tillhouse.operators import queries as operators
from tillhouse.operators import sql as operators_sql
from tillhouse.plans import queries as plans
from tillhouse.plans import sql as plans_sql
from tillhouse.quality import queries as quality
from tillhouse.quality import sql as quality_sql
from tillhouse.reports import queries as reports
from tillhouse.reports import sql as reports_sql
from tillhouse.streaming import queries as streaming
from tillhouse.streaming import sql as streaming_sql

REFERENCE_SQL = {
    marts.finished_orders: marts_sql.FINISHED_ORDERS_SQL,
    marts.finished_order_value: marts_sql.FINISHED_ORDER_VALUE_SQL,
    marts.successful_logins: marts_sql.SUCCESSFUL_LOGINS_SQL,
    marts.customer_login_count: marts_sql.CUSTOMER_LOGIN_COUNT_SQL,
    marts.best_customers: marts_sql.BEST_CUSTOMERS_SQL,
    marts.best_sellers: marts_sql.BEST_SELLERS_SQL,
    marts.best_suppliers: marts_sql.BEST_SUPPLIERS_SQL,
    plans.marts_refresh_restart: plans_sql.MARTS_REFRESH_RESTART_SQL,
    plans.erase_customers: plans_sql.ERASURE_REPORT_SQL,
    exchange.database_round_trip: marts_sql.FINISHED_ORDERS_SQL,
    operators.merge_inner: operators_sql.MERGE_INNER_SQL,
    operators.group_first: operators_sql.GROUP_FIRST_SQL,
    operators.distinct_values: operators_sql.DISTINCT_VALUES_SQL,
    operators.sort_multi_key: operators_sql.SORT_MULTI_KEY_SQL,
    operators.row_apply: operators_sql.ROW_APPLY_SQL,
    operators.group_apply: operators_sql.GROUP_APPLY_SQL,
    quality.source_profile: quality_sql.SOURCE_PROFILE_SQL,
    quality.duplicate_keys: quality_sql.DUPLICATE_KEYS_SQL,
    quality.orphan_references: quality_sql.ORPHAN_REFERENCES_SQL,
    quality.validate_order_items: quality_sql.QUARANTINED_ORDER_ITEMS_SQL,
    quality.incomplete_order_values: quality_sql.INCOMPLETE_ORDER_VALUES_SQL,
    quality.units_reconciliation: quality_sql.UNITS_RECONCILIATION_SQL,
    quality.buyers_without_login: quality_sql.BUYERS_WITHOUT_LOGIN_SQL,
    quality.customer_identity_clusters: quality_sql.CUSTOMER_IDENTITY_CLUSTERS_SQL,
    quality.best_persons: quality_sql.BEST_PERSONS_SQL,
    incremental.upsert_orders: incremental_sql.UPDATED_ORDERS_SQL,
    incremental.incremental_order_value: incremental_sql.UPDATED_ORDER_VALUE_SQL,
    incremental.incremental_best_sellers: incremental_sql.UPDATED_BEST_SELLERS_SQL,
    reports.sales_fact_table: reports_sql.SALES_FACTS_SQL,
    reports.dimension_tables: reports_sql.DIMENSION_ROWS_SQL,
    reports.daily_revenue: reports_sql.DAILY_REVENUE_SQL,
    reports.revenue_rollup: reports_sql.REVENUE_ROLLUP_SQL,
    reports.coupon_effectiveness: reports_sql.COUPON_EFFECTIVENESS_SQL,
    reports.order_status_by_month: reports_sql.ORDER_STATUS_BY_MONTH_SQL,
    reports.order_status_transitions: reports_sql.ORDER_STATUS_TRANSITIONS_SQL,
    reports.top_products_per_category: reports_sql.TOP_PRODUCTS_PER_CATEGORY_SQL,
    reports.product_abc_classes: reports_sql.PRODUCT_ABC_CLASSES_SQL,
    reports.supplier_scorecard: reports_sql.SUPPLIER_SCORECARD_SQL,
    reports.unsold_products: reports_sql.UNSOLD_PRODUCTS_SQL,
    reports.product_return_rates: reports_sql.PRODUCT_RETURN_RATES_SQL,
    reports.sales_by_zip_and_gender: reports_sql.SALES_BY_ZIP_AND_GENDER_SQL,
    reports.customer_rfm: reports_sql.CUSTOMER_RFM_SQL,
    reports.cohort_retention: reports_sql.COHORT_RETENTION_SQL,
    reports.revenue_by_buyer_standing: reports_sql.REVENUE_BY_BUYER_STANDING_SQL,
    reports.daily_login_activity: reports_sql.DAILY_LOGIN_ACTIVITY_SQL,
    reports.login_sessions: reports_sql.LOGIN_SESSIONS_SQL,
    reports.failed_login_streaks: reports_sql.FAILED_LOGIN_STREAKS_SQL,
    reports.order_last_login: reports_sql.ORDER_LAST_LOGIN_SQL,
    reports.login_to_order_conversion: reports_sql.LOGIN_TO_ORDER_CONVERSION_SQL,
    mining.products_bought_together: mining_sql.PRODUCTS_BOUGHT_TOGETHER_SQL,
    mining.frequent_baskets: mining_sql.FREQUENT_BASKETS_SQL,
    mining.product_centrality: mining_sql.PRODUCT_CENTRALITY_SQL,
    streaming.stream_successful_logins: streaming_sql.DISTINCT_SUCCESSFUL_LOGINS_SQL,
    streaming.stream_customer_login_count: marts_sql.CUSTOMER_LOGIN_COUNT_SQL,
    streaming.stream_failed_login_alerts: streaming_sql.FAILED_LOGIN_ALERTS_SQL,
    streaming.stream_order_status: incremental_sql.LATEST_UPDATES_SQL,
    streaming.stream_finished_order_value: streaming_sql.ORDER_TOTALS_SQL,
    streaming.stream_best_sellers: streaming_sql.BEST_SELLER_BOARD_SQL,
}


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)
