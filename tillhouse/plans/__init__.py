"""DataFrame transformations that build the warehouse tables from the source extracts."""
