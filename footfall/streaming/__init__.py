"""Structured Streaming jobs over the app log, and the state they persist between batches."""
