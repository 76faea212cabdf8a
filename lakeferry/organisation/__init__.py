"""Organisational structure: staff, reporting lines and charts of accounts."""
