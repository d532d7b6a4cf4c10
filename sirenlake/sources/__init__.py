"""Readers for the input tables, CSV code lists, JSON files and the paginated HTTP API."""
