"""Batch jobs that read a source and maintain stored tables."""
