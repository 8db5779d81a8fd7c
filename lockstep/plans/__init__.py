"""Restartable end-to-end jobs that chain operators and write output and quarantine tables."""
