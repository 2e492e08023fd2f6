"""Feed ingestion and table storage: paginated downloads, landing files, caches and tables."""
