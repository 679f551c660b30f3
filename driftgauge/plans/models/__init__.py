"""Impact of drift on the models that consume the feature table."""
