"""Readers for raw JSON input, JSON path lists and typed historical data."""
