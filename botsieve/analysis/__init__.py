"""Reports on traffic, detection rules and the blocklist, written as DataFrame transformations."""
