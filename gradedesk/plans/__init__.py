"""Batch jobs that read their inputs, run operators and write the results to the given locations."""
