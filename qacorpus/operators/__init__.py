"""Reusable DataFrame steps: flattening, latest copies, pairing, skew-safe numbering and look-backs, top-k."""
