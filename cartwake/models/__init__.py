"""Models learned from the activity log: predictions, segments, recommendations and outliers."""
