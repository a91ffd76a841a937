"""Reusable DataFrame operators: dedupe, exact medians, pivots, profiles, statistics."""
