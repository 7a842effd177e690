"""Data lake, data quality, trend and history jobs for the daily chart snapshots."""
