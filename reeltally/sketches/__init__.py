"""Approximate aggregations using mergeable sketches, for metrics that are costly to compute exactly."""
