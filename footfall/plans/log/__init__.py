"""Raw log parsing, cleaning and auditing."""
