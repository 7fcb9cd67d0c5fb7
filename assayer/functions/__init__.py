"""Column expressions that use only Spark's built-in functions and never raise on invalid data."""
