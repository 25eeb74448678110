"""Data quality checks that gate the rebuild, and reports on feed completeness and reliability."""
