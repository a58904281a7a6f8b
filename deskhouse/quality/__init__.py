"""Bronze data profiling and data quality audits across extracts and layers."""
