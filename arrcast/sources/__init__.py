"""Readers for source data, and readers and writers for warehouse tables."""
