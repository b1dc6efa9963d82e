"""Column expressions for dates and times, JSON, offset bitmaps, search terms and app versions."""
