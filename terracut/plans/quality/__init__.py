"""Data quality checks and repairs for geometries, bounding boxes and attributes."""
