"""Column profiling: statistics, type inference, role inference and anomaly detection."""
