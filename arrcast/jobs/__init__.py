"""Jobs that read sources or warehouse tables and write results. Each is safe to rerun after an interruption."""
