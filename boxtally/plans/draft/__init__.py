"""Draft reports: standings, pick performance and missed picks."""
