"""Read extracts and CSV exports, stage intermediate results and store tables."""
