"""Model training, scoring and explanation."""
