"""Published reports and chart datasets."""
