"""Sales dashboard metrics and order line analytics."""
