"""Data sources and sinks: landing files, catalog tables and table merges."""
