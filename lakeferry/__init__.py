"""Spark jobs that move, curate and analyse data between web APIs, a lake and a warehouse."""

__version__ = "0.1.0"
