"""The seven reporting tables (data marts) derived from the source tables."""
