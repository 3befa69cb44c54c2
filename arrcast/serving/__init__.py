"""Serving layer for dashboards and reports: cross-company aggregates and filtered views."""
