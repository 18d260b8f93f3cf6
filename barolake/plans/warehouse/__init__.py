"""Load and deduplicate the warehouse, and reconcile it with the data lake."""
