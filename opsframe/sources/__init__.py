"""Input schemas, readers and writers for the operational tables."""
