"""Service usage reports by label, subscriber and geography."""
