"""Structured Streaming jobs that incrementally update a warehouse as new data arrives."""
