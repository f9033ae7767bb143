"""Idempotent batch jobs that write and maintain stored tables."""
