"""The end-to-end hourly job, run from a single entry point."""
