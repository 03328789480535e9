"""Incremental jobs that update stored results from export batches, either streamed or applied manually."""
