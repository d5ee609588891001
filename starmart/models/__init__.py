"""Statistical models for market analysis and missing data imputation."""
