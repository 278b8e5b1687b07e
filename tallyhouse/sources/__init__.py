"""Schemas, readers and job output tables."""
