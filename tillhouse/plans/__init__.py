"""Multi-table orchestration: full builds, resumable refreshes and downstream rebuilds after a reload."""
