"""Transformations over a store. Those that modify it return a `Change` for the caller to commit."""
