"""Merchant feedback analysis: sentiment, themes, digests and a summary."""
