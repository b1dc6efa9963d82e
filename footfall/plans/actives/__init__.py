"""Daily active devices, computed from the log in batch."""
