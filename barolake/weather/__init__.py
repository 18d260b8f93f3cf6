"""Schemas, rules and layers that configure the generic operators for the weather feed."""
