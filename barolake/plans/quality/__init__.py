"""Validate and profile responses and bronze rows, and generate samples to test cleaning rules."""
