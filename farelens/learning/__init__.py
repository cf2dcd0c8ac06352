"""Model training, validation and tuning."""
