"""Export regional data in other schemas, layouts and formats for downstream consumers."""
