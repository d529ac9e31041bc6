"""Sales data sources and storage: files, change feeds, imports and synthetic data generators."""
