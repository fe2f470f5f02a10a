"""Readers for the five source types: database, PDF, web service, CSV and JSON."""
