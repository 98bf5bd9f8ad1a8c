"""Tillhouse: a retail data warehouse on PySpark.

Landing files are ingested into a raw layer, refined into typed tables, and aggregated into daily KPIs,
either by a full refresh or incrementally from change streams.
"""

__version__ = "0.1.0"
