"""Reusable DataFrame transformations, both general-purpose and basketball-specific."""
