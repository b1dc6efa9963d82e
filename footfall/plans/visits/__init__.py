"""Sessions and page paths."""
