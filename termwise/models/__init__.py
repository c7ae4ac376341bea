"""Training, tuning, persistence and explainability for MLlib gradient-boosted tree forecasters."""
