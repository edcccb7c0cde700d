"""Pipelines: compositions of operators that produce the named tables and reports."""
