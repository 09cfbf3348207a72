"""Models that impute categories, match and cluster offers, and weight conflicting values."""
