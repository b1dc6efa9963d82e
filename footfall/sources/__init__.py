"""Input sources: stored tables, Kafka, a landing directory and an archive."""
