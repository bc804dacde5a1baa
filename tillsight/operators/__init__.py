"""Reusable DataFrame operators that do not reference payments tables by name."""
