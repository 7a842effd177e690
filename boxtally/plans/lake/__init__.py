"""Ingest stats service records into the basketball data lake, partitioned by season."""
