"""Structured Streaming versions of the run log, the billing roll-up and the extract totals."""
