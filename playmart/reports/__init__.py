"""Exact reports on songs, artists, sessions and listeners."""
