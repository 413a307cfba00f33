"""Reusable DataFrame transformations. Keys, columns and timestamps are parameters, so they work with any dataset."""
