"""Warehouse build plans: full, quality-gated, partial, resumed, incremental and backfill."""
