"""Data quality checks, statistics and ratings for the basketball game logs."""
