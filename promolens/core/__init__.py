"""Domain-independent DataFrame utilities: skew-aware joins, ranking and graph algorithms."""
