"""Approximate metrics from probabilistic data structures."""
