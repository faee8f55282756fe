"""Parsers that turn raw text tables into typed DataFrames.

Each parser evaluates a line once and drops (or, for ad logs, defaults) the
lines that do not parse, without failing the job.
"""
