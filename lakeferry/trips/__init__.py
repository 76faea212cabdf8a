"""Taxi trips: ingestion, cleaning, type casting, reports and models."""
