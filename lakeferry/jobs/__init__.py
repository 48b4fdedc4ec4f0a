"""Batch write jobs: replication, warehouse loads, table maintenance, extraction and delivery."""
