"""Card fraud detection on Spark: random forest training, batch and streaming scoring, alert storage and reporting."""
