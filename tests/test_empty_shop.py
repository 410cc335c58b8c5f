"""Tests that every query runs on a dataset with no rows or source files."""

import pytest

from tillhouse.cli import discover_queries

# Reports that return a fixed number of rows; all other queries return none.
FIXED_ROW_COUNTS = {
    "warehouse_build": 15,
    "marts_refresh_restart": 7,
    "rebuild_dependent_marts": 7,
    "guarded_reload": 8,
    "erase_customers": 16,
    "rejected_values": 31,
    "sink_table_replace": 3,
    "source_profile": 31,
    "orphan_references": 7,
    "units_reconciliation": 5,
}


@pytest.mark.parametrize("name", discover_queries())
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    rows = discover_queries()[name](spark, empty_dir).collect()
    count_column = "loaded_count" if name == "rejected_values" else "row_count"
    assert [row[count_column] for row in rows] == [0] * FIXED_ROW_COUNTS.get(name, 0)
