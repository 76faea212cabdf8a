"""Customers: change data capture, history, purchase behaviour, entity resolution and models."""
