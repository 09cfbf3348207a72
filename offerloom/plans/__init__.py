"""Batch jobs: each combines operators and commits its tables in one step."""
