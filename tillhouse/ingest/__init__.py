"""Load a delivery of raw files into the warehouse's eight source tables."""
