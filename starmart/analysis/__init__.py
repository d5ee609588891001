"""Market analyses beyond the standard reports: competition, targeting, geography and prices."""
