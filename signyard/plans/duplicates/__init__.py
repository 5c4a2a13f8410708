"""Duplicate detection: physical sites with multiple ids, and ids shared by multiple sites."""
