"""Streaming ingestion, quality checks and cleaning. No job drops late data or double-counts rows."""
