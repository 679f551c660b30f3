"""Population analysis of the feature table: customer turnover and household linkage."""
