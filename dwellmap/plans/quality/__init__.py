"""Data quality reports on the feeds: rejected, late, duplicate and missing records."""
