"""Reusable, skew-tolerant DataFrame operators for spatial joins, ordering and graph algorithms."""
