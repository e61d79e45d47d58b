"""Strategies for matching plays to the catalog when the exact lookup fails."""
