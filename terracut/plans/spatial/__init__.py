"""Spatial relationships between features: containment, proximity and connectivity."""
