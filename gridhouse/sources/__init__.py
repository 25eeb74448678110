"""Data sources and storage: provider responses, landing folders and warehouse tables."""
