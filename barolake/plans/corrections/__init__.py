"""Correct stored readings with re-fetched values, and detect or fill gaps."""
