"""Data profiling, monitoring and recurring data quality checks."""
