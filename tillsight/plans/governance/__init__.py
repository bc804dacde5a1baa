"""Data governance: row-level security, column masking, governed samples and data recovery."""
