"""Reusable query plan helpers for distributed ranking, joins and graph algorithms."""
