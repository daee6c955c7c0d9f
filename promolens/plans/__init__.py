"""Batch jobs that validate their inputs, run operators and commit the results."""
