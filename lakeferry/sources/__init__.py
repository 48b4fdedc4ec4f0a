"""Data sources: databases, the data lake and the REST service."""
