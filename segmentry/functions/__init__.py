"""Column-level helpers for timezone-naive timestamps, identifiers, rates and strict parsing."""
