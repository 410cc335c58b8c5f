"""Storage for warehouse tables and per-run scratch data."""
