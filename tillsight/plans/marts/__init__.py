"""Staging views, the analytics marts built on them, and their tests."""
