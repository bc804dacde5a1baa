"""Data sources and sinks: raw tables, stored tables and file formats."""
