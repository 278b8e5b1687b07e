"""Spark jobs that run, log and verify the migration of a card-billing warehouse."""

__version__ = "0.1.0"
