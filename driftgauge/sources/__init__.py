"""Read input tables, write output tables, and persist intermediate results."""
