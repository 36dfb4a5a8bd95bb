"""Schedulable jobs that read tables, apply operators and commit the results."""
