"""Data sinks. Writes are safe to retry after an interruption and never delete replaced data."""
