"""Reports on where people live, work and gather."""
