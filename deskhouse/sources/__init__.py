"""Readers for each extract format, and the landing zone that stores their rows as strings."""
