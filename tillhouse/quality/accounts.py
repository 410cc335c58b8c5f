"""Find customer accounts that are missing from the ranking or belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_money
from tillhouse.functions.text import normalize_text
from tillhouse.marts.customers import count_logins, successful_logins
from tillhouse.marts.sales import Sales
from tillhouse.operators.components import find_component_roots
from tillhouse.operators.grouping import sum_by_key, filter_not_null, union_by_name
from tillhouse.operators.joins import (
    left_join_fill_zero,
    lookup,
    with_match_flag,
    tiled_join,
)
from tillhouse.operators.ordering import with_row_number, sort_order
from tillhouse.operators.similarity import find_similar_texts
from tillhouse.storage.scratch import materialize

_IDENTITY_COLUMNS = ("first_name", "last_name", "address")


def buyers_without_login(
    sales: Sales, login_attempts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return buyers with no successful login, with their order count, revenue, failed attempts and a known-customer flag."""
    buyers = (
        filter_not_null(sales.by_order(), "customer_id")
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            sum_money("final_value").alias("revenue"),
        )
    )
    login_counts = login_attempts.groupBy("customer_id").agg(
        F.count_if("login_successful").alias("successes"),
        F.count_if(~F.col("login_successful")).alias("failed_attempts"),
    )
    with_login_counts = buyers.join(login_counts, "customer_id", "left").fillna(
        0, ["successes", "failed_attempts"]
    )
    never_logged_in = with_login_counts.filter(F.col("successes") == 0).drop(
        "successes"
    )
    return with_match_flag(
        never_logged_in,
        customers.select(F.col("id").alias("customer_id")),
        "customer_id",
        "known",
    )


def find_near_duplicate_customers(
    customers: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return all id pairs in the same zip code whose normalized full names are within edit distance ``max_edits``.

    Only distinct names are compared; the matches are then joined back to their ids.
    """
    full_name = normalize_text(F.concat_ws(" ", "first_name", "last_name"))
    customer_names = filter_not_null(
        customers, "id", "first_name", "last_name", "zip_code"
    ).select("zip_code", full_name.alias("name"), "id")
    accounts = materialize(customer_names.distinct())
    duplicate_names = (
        accounts.groupBy("zip_code", "name").count().filter(F.col("count") > 1)
    )
    exact_matches = duplicate_names.select("zip_code", "name", "name", F.lit(0))
    name_pairs = materialize(
        find_similar_texts(accounts, "zip_code", "name", max_edits).union(exact_matches)
    )
    pairs_with_left_id = materialize(
        tiled_join(
            name_pairs,
            accounts.toDF("zip_code", "text_a", "one"),
            ["zip_code", "text_a"],
        )
    )
    id_pairs = tiled_join(
        pairs_with_left_id,
        accounts.toDF("zip_code", "text_b", "other"),
        ["zip_code", "text_b"],
    )
    return (
        id_pairs.filter(F.col("one") != F.col("other"))
        .groupBy(
            F.least("one", "other").alias("id_a"),
            F.greatest("one", "other").alias("id_b"),
        )
        .agg(F.min("distance").alias("distance"))
    )


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Map each customer id to its identity cluster's minimum id (``person_id``) and size (``account_count``).

    Ids are linked transitively by matching normalized name and address. Each id is linked only to the minimum id
    of an identity, so the edge count for a common identity grows linearly with its ids rather than quadratically.
    """
    accounts = filter_not_null(customers, "id")
    identities = accounts.select(
        "id", *(normalize_text(column).alias(column) for column in _IDENTITY_COLUMNS)
    )
    identities = materialize(
        identities.filter(
            F.forall(F.array(*_IDENTITY_COLUMNS), lambda value: value != "")
        )
    )
    id_bounds = identities.groupBy(*_IDENTITY_COLUMNS).agg(
        F.min("id").alias("lowest"), F.max("id").alias("highest")
    )
    edges = lookup(
        identities,
        id_bounds.filter(F.col("lowest") < F.col("highest")),
        _IDENTITY_COLUMNS,
    )
    roots = find_component_roots(edges.select("id", "lowest")).toDF(
        "customer_id", "person_id"
    )

    persons = (
        accounts.select(F.col("id").alias("customer_id"))
        .distinct()
        .join(roots, "customer_id", "left")
    )
    persons = persons.withColumn("person_id", F.coalesce("person_id", "customer_id"))
    extra_account_counts = roots.groupBy("person_id").agg(
        F.count("*").alias("further_accounts")
    )
    return left_join_fill_zero(persons, extra_account_counts, "person_id").select(
        "customer_id",
        "person_id",
        (F.col("further_accounts") + 1).alias("account_count"),
    )


def best_persons(
    clusters: DataFrame, sales: Sales, login_attempts: DataFrame
) -> DataFrame:
    """Rank all persons from ``resolve_identities`` by total revenue across their accounts.

    An account-level ranking can overlook someone who opened a new account with each change of address.
    """
    spend = sum_by_key(sales.by_order(), "customer_id", spent="final_value")
    activity = union_by_name([spend, count_logins(successful_logins(login_attempts))])
    accounts = clusters.join(activity, "customer_id", "left")
    persons = sum_by_key(
        accounts,
        ["person_id", "account_count"],
        login_count="login_count",
        revenue="spent",
    )
    ranked = with_row_number(
        persons, sort_order({"revenue": "desc", "person_id": "asc"}), "rank"
    )
    return ranked.withColumn("revenue", F.col("revenue").cast("double"))
