"""Batch jobs that run plans and store the results."""
