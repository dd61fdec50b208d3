"""Model training, persistence and explainability."""
