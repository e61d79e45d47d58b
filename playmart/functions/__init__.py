"""Column expressions shared by the jobs. None depends on the session's time zone."""
