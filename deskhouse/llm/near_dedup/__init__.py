"""Cluster near-duplicate documents using SetSketch registers, followed by exact verification."""
