"""School exam pipelines: file ingestion, lake zones, data quality, appeals, reports and models."""
