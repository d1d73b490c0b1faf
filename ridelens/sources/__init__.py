"""Declared schemas and readers for the service's extracts."""
