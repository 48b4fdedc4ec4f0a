"""Structured Streaming jobs. Each processes available data and stops, unless given an interval."""
