"""Tables refreshed incrementally from the raw tables' change streams.

These streams use neither watermarks, which would drop late data, nor streaming aggregations, which
cannot retract a revised order. State is stored in regular tables and updated in each micro-batch.
"""
