"""Batch jobs that take their inputs and paths as arguments and write their results."""
