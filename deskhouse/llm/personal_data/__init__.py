"""PII detection in text using weak supervision, with no hand-labelled spans."""
