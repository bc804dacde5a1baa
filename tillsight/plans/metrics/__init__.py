"""Payments metric definitions and the queries built on them."""
