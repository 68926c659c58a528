"""Statistics over the collected tables."""
