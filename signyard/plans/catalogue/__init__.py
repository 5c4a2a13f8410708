"""The catalogue of sellable sites and its history across versions of vendor files."""
