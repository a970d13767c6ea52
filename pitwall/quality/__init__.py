"""Data quality checks for dropped, missing or misassigned records in the feeds and the warehouse."""
