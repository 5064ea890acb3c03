"""Spark jobs that turn XML feeds of annuity transactions into flat extracts, tables and reports."""

__version__ = "0.1.0"
