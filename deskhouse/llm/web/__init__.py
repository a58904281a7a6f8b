"""Main text extraction and site boilerplate removal for web pages."""
