"""Table storage: catalog layers, incremental tables, and the shared scratch folder."""
