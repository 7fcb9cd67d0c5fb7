"""Validation suites, user-defined rules and reports built from their logs."""
