"""Tests for data quality checks with no SQL equivalent and for the validation output tables."""

import re
from collections import defaultdict
from itertools import combinations

import pytest

from tests.brute_force import edit_distance
from tests.comparing import assert_same_rows
from tests.made_up import stored_rows
from tillhouse.quality import queries
from tillhouse.quality.order_lines import (
    ACCEPTED_TABLE,
    QUARANTINE_TABLE,
    validate_order_items,
)
from tillhouse.storage.tables import create_scratch_warehouse


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_near_duplicates_match_brute_force_comparison(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    customers_by_zip = defaultdict(set)
    for customer_id, first_name, last_name, _, _, zip_code in stored_rows(
        data_dir, "customers"
    ):
        if None not in (customer_id, first_name, last_name, zip_code):
            name = re.sub(
                r"[ \t\r\n]+", " ", f"{first_name} {last_name}".lower()
            ).strip(" ")
            customers_by_zip[zip_code].add((customer_id, name))
    distances_by_pair = defaultdict(list)
    for customers in customers_by_zip.values():
        for (id_a, name_a), (id_b, name_b) in combinations(sorted(customers), 2):
            distances_by_pair[id_a, id_b].append(edit_distance(name_a, name_b))
    expected = [
        (*ids, min(distances))
        for ids, distances in distances_by_pair.items()
        if ids[0] != ids[1] and min(distances) <= 2
    ]
    assert expected
    assert_same_rows(queries.near_duplicate_customers(spark, data_dir), expected)


def test_union_of_accepted_and_quarantined_lines_equals_input(spark, awkward_dir):
    warehouse = create_scratch_warehouse(spark, awkward_dir)
    validate_order_items(warehouse)
    accepted = warehouse[ACCEPTED_TABLE]
    assert_same_rows(accepted, accepted.distinct())
    assert_same_rows(
        accepted.union(warehouse[QUARANTINE_TABLE].drop("reason")),
        warehouse["order_items"],
    )
