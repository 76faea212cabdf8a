"""Reported disease cases: from the web API and JSON dumps to curated datasets and reports."""
