"""Batch jobs that read their inputs, chain the operators and write the results."""
