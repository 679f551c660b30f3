"""Additional distribution drift analyses: over time, by population segment, and by category."""
