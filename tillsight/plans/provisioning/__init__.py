"""End-to-end provisioning of the data product from a single entry point."""
