"""Batch jobs that read from a source and persist their results."""
