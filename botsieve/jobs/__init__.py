"""Idempotent batch jobs that keep stored tables up to date."""
