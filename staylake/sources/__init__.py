"""Raw tables, CSV reading, raw-layer loads and warehouse storage."""
