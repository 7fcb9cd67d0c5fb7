"""Data quality rules: the rule catalog, check implementations, suites and run history."""
