"""Skew-resistant DataFrame operators that stay distributed when one key dominates the data."""
