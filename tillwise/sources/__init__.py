"""Data ingestion: schemas, raw export cleaning, daily deliveries and table storage."""
