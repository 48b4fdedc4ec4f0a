"""Read-only audits and analyses of the ingested data and the ingestion pipeline."""
