"""Ingest responses into the bronze layer and maintain its tables."""
