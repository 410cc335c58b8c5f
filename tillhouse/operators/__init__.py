"""Domain-agnostic DataFrame operators designed to handle heavily skewed keys."""
