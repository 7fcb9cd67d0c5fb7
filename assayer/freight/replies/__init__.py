"""Recorded LLM responses about the columns of the freight lake."""
