"""DataFrame transformations for scoring, alerting, reporting and model evaluation."""
