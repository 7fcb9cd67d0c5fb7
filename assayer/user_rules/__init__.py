"""User-defined rules: translate sentences to SQL conditions, validate them and find the failing rows."""
