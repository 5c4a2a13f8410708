"""Models that improve on rule-based header mapping and imputation of missing rates and formats."""
