"""Jobs that load and maintain the warehouse, from provider requests to published tables."""
