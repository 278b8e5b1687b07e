"""Batch jobs, each a function of a session and the folder of input tables.

Jobs that keep tables take an ``out_dir``; without one they write to a new scratch folder. Each
``*_sql`` module states the results of its neighbour in DuckDB SQL, for the tests to compare with.
"""
