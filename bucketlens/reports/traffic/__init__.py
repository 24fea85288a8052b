"""Download traffic and service load reports."""
