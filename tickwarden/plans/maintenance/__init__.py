"""Maintenance jobs for large tables: resumable loads, bucketing and idempotency checks."""
