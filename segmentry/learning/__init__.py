"""ML models that complement the rule-based segments: propensity, lookalikes and clustering."""
