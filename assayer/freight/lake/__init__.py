"""Ingestion, discovery and incremental update jobs for the freight lake."""
