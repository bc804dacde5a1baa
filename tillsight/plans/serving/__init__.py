"""Serving tables optimised for point lookups, and the lookup queries."""
