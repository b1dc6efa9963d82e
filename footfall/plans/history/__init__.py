"""Trends and device histories from the journal of index writes."""
