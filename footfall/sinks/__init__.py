"""Output sinks: daily indexes, bulk-load files, Elasticsearch and lookup tables."""
