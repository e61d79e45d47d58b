"""Approximate queries based on small mergeable sketches, each with a documented error bound."""
