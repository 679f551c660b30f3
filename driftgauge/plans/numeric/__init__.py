"""Monitoring for the raw numeric values and scores that the categorical monitor excludes."""
