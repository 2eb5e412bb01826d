"""Example queries on the extracts, each demonstrating one of the library's operations.

Use them to inspect a single migration step or as starting points for new jobs.
"""
