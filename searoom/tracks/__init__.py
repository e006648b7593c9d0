"""Per-vessel track transformations: cleaning, metrics, resampling and reshaping."""
