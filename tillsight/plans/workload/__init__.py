"""Latency and queueing analysis of the query log."""
