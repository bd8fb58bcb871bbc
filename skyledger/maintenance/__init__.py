"""Batch jobs that modify stored tables; each is safe to rerun or resume after a failure."""
