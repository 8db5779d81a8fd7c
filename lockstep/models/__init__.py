"""Spark ML models for trades and documents. Each can be trained, saved and applied independently."""
