"""Tests for the DataFrame operators."""
