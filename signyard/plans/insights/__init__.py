"""Inventory analytics: sheet summaries, market rates and approximate aggregates."""
