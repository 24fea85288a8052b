"""Download speed reports by account, route and time."""
