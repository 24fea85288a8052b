"""Data quality reports on log completeness, timeliness and validity."""
