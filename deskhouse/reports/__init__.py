"""Dashboards and operational reports built on the silver and gold layers."""
