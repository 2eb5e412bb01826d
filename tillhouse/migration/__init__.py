"""Build, validate, publish, refresh and back up the warehouse."""
