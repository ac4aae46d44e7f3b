"""Ingestion, incrementally updated tables and analytics for the live message feed."""
