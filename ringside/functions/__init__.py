"""Column expressions shared by the jobs: text cleanup, parsers and statistics."""
