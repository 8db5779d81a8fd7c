"""Readers and writers for landed tables, CSV folders, persistent tables and staging data."""
