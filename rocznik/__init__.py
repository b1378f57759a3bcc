"""Spark jobs for a yearly municipal statistics panel.

Landed API pages and measure files are resolved to territorial codes, cleaned,
pivoted into a star schema that is refreshed by upsert, checked, and summarised
into per-resident indicators, regional benchmarks and trend forecasts.
"""

__all__ = ["session", "tables"]
