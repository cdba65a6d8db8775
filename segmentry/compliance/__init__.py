"""Consent and contact compliance: targeting eligibility and audits of sent messages."""
