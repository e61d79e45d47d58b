"""Models trained on listening history."""
