"""Models trained on the order lines and evaluated on held-out data."""
