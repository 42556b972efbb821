"""Reports on base stations: their records, load, outages and handovers."""
