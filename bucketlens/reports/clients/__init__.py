"""Reports on download clients and their behavior."""
