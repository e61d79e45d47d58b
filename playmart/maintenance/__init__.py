"""Maintenance jobs that keep stored tables up to date without a full rebuild."""
