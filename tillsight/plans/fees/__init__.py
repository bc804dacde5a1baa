"""The fee schedule, and the audit of billed fees against it."""
