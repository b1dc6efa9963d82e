"""Movie search."""
