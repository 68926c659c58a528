"""Models trained on the collected tables and evaluated on held-out rows."""
