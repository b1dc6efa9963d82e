"""Streaming jobs run against a replay of the stored log."""
