"""Warehouse models: staged history, current state, marts and published tables."""
