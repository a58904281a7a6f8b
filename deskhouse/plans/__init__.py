"""The silver and gold layers, their incremental refresh, and the end-to-end pipeline."""
