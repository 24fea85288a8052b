"""Reports on the object lifecycle, from upload to download."""
