"""Reports on subscriber mobility and co-location."""
