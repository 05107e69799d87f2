"""Where data comes from and goes to: the catalog store and the ingestion of raw tables."""
