"""Tests for ``barolake.functions``."""
