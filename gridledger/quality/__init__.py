"""Data quality checks and audits for freshness, completeness, consistency and idempotency."""
