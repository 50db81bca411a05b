"""General-purpose, skew-resistant DataFrame operators that don't require all rows of a key to fit in one task."""
