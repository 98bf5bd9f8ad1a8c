"""Data quality checks. Issues are only reported and never fail a run."""
