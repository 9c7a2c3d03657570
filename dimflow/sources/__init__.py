"""Readers and writers: inputs, the warehouse, CSV exports and report text."""
