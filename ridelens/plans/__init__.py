"""Composed jobs over the service's tables."""
