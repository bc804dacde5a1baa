"""The three maintained tiers: enriched rows, the transaction fact table and its aggregates."""
