"""Data quality checks on the stored tables, and diagnostics for rows that the marts drop or double-count."""
