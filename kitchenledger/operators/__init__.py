"""Reusable DataFrame steps: cleaning, delivered lines, order facts, lookups, rounding."""
