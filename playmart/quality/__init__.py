"""Data quality checks for diagnosing problems in incoming batches and loads."""
