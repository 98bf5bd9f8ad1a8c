"""Models fitted on the refined tables. Each predictive model is evaluated on held-out data."""
