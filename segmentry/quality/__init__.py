"""Data quality: column checks, rule audits, freshness, quarantine and table profiles."""
