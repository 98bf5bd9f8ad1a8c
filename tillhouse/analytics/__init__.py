"""Reports beyond the daily KPI tables: period rollups, customer analytics, basket analysis and change history."""
