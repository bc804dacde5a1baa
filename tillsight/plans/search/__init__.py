"""Keyword, vector and hybrid search over feedback and support cases."""
