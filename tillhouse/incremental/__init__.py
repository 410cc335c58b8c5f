"""Incrementally update stored tables and marts from deliveries and change logs, without a full reload."""
