"""Profiling, type and role inference, anomaly detection and sampling for the freight tables."""
