"""Low-cost approximate aggregations based on small, mergeable sketches."""
