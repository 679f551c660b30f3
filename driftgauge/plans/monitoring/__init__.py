"""The weekly drift and crosstab monitors, and the tables that they publish."""
