"""Extract SQL tables in full or incrementally, and export observations to downstream systems."""
