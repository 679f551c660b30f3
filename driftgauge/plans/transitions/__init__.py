"""Customer-level transitions between feature values, and diagnostics derived from them."""
