"""Maintenance and audits of the daily indexes."""
