"""Batch jobs that connect sources to operators and publish the results."""
