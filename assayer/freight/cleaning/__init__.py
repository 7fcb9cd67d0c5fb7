"""Cleaning jobs for the freight tables, covering individual data-quality issues and whole tables."""
