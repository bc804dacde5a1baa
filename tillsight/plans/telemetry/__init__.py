"""Load, unload, flatten and summarise JSON reports from payment terminals."""
