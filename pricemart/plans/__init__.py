"""Batch jobs that read inputs, apply the operators and write the results."""
