"""Read-only data quality checks for source data and warehouse tables."""
