"""Models trained on map features to impute missing attributes."""
