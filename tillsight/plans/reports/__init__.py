"""Business reports on volume, declines and weekly performance."""
