"""Restartable Structured Streaming jobs: landings, merges and rollups."""
