"""Models trained on the lake's own data to infer column roles, types and typical values without external input."""
