"""Detect and fix data quality issues in the extracts before loading the warehouse."""
