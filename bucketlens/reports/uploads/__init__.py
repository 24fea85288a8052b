"""Upload health and uploader activity reports."""
