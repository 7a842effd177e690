"""Readers and writers for the storage layouts the jobs use."""
