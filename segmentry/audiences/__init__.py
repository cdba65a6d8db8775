"""Audience filtering, summary metrics, exports and campaign activation."""
