"""Tests for barolake."""
