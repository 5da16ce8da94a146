"""Batch jobs that apply operators to stored tables. Each job is safe to retry after a failure."""
