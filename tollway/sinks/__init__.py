"""Report and table writers."""
