"""Structured Streaming jobs over arriving sales lines and uploaded CSV files."""
