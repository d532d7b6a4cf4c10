"""Models trained on staged incidents and evaluated on held-out data."""
