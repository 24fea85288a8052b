"""Batch jobs with side effects: they read from paths, register views and write tables."""
