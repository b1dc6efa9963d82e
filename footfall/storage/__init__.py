"""Parquet tables and scratch directories on the cluster's shared file system."""
