"""Column expressions shared by the jobs. None of them raises on malformed data."""
