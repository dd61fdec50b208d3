"""Batch jobs that read input, apply operators and publish results to the given locations."""
