"""Exact and approximate reports on segments, campaigns and product usage."""
