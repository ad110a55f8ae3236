"""Table schemas, loading, storage and ingestion of the billing tables."""
