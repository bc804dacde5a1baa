"""Supervised models with a time-based train/score split, and unsupervised topic discovery."""

from datetime import date

# Models train on rows before this date and score rows on or after it.
SCORING_START = date(2025, 9, 1)
